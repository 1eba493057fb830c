"""Tests for the helpers shared by corpus operators: batch slicing, word hashing, key collisions and checkpointing."""

import subprocess
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from boardmood.llm.batches import SLICE_BYTES, slices
from boardmood.llm.collisions import find_key_collisions
from boardmood.llm.near_duplicates import SimilarityConfig
from boardmood.llm.quality_rules import with_statistics
from boardmood.llm.steps import keeping_only_result, checkpoint_step
from boardmood.llm.texts import hash_lowercase_words, hash_shingles
from boardmood.session import ARROW_BATCH_BYTES_KEY, limit_arrow_batch_size
from tests.llm.corpora import WORD_PATTERN, documents
from tests.support import session_settings


def test_slices_preserve_rows_and_limit_size_excluding_first_row():
    texts = pa.array(
        ["a" * 1000] * 9000 + ["b" * 5 * SLICE_BYTES, "", None] + ["c" * 1000] * 3000
    )
    chunks = list(slices(texts))
    assert pa.concat_arrays(chunks) == texts and list(slices(texts[:0])) == []
    assert max(chunk[1:].nbytes for chunk in chunks) < 1.5 * SLICE_BYTES


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aAé\0 \n\x0b\xa0", "abcdefgh"]), max_size=14).map(
            "".join
        ),
        min_size=1,
    )
)
def test_shingle_hashes_are_equal_iff_words_are_equal(texts):
    word_lists = [
        [word.encode().lower() for word in WORD_PATTERN.findall(text)] for text in texts
    ]
    expected = [
        [tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))]
        for words in word_lists
    ]
    hashes, offsets = hash_shingles(
        *hash_lowercase_words(pa.array(texts)), 3, keep_short=True
    )
    pairs = set(zip(sum(expected, []), hashes.tolist(), strict=True))
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert (
        len(pairs)
        == len({words for words, _ in pairs})
        == len({shingle_hash for _, shingle_hash in pairs})
    )


def test_finds_collisions_across_partitions_for_rare_and_hot_keys(spark):
    keys = [0 if doc_id % 3 == 0 else doc_id % 5000 for doc_id in range(6000)]
    df = spark.createDataFrame(
        list(enumerate(keys)), "doc_id bigint, key bigint"
    ).repartition(5)
    collisions = find_key_collisions(
        df,
        lambda batch: {name: batch[name].to_numpy() for name in batch.column_names},
        len(keys),
    )
    counts = Counter(keys)
    expected = [
        (key, doc_id, keys.index(key) == doc_id)
        for doc_id, key in enumerate(keys)
        if counts[key] > 1
    ]
    assert sorted(collisions.collect()) == sorted(expected)


def test_operator_keeps_result_and_deletes_intermediate_checkpoints(spark):
    checkpoint_files = []

    @keeping_only_result
    def double_ids(df):
        checkpointed_df = checkpoint_step(df, "step")
        checkpoint_files.extend(
            Path(file.removeprefix("file:")) for file in checkpointed_df.inputFiles()
        )
        assert all(file.exists() for file in checkpoint_files)
        return checkpointed_df.selectExpr("2 * id AS twice")

    assert sorted(double_ids(spark.range(3)).collect()) == [(0,), (2,), (4,)]
    assert checkpoint_files and not any(file.exists() for file in checkpoint_files)


def test_arrow_batch_size_is_set_only_by_job_setup_when_unset(spark):
    with session_settings(spark, {ARROW_BATCH_BYTES_KEY: "1m"}):
        limit_arrow_batch_size(spark)
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "1m"
        spark.conf.unset(ARROW_BATCH_BYTES_KEY)
        with_statistics(documents(spark, ["text"])).collect()
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None
        limit_arrow_batch_size(spark)
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "4m"


def test_worker_code_runs_without_library_installed(tmp_path):
    def task():
        return SimilarityConfig().sketch(
            pa.record_batch({"doc_id": [1], "text": ["a b c d e f"]})
        )["n_shingles"]

    worker_script = "import pickle, sys; sys.modules['boardmood'] = None; print(pickle.load(sys.stdin.buffer)())"
    output = subprocess.check_output(
        [sys.executable, "-c", worker_script],
        input=cloudpickle.dumps(task),
        cwd=tmp_path,
    )
    assert output.strip() == b"[2]"
