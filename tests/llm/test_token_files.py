"""Test token files against the reference tokenizer and verify the file layout that training jobs read."""

import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs
from tokenizers import Tokenizer

from boardmood.llm import queries, token_files
from boardmood.llm.inputs import BYTE_TOKENIZER_FILE, get_tokenizer_path
from boardmood.llm.token_files import (
    TextEncoder,
    read_part,
    read_token_files,
    write_token_files,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import session_settings

FRAGMENTS = [
    *" \n\t.,'sé漢1\x7f\x1c\x85\xa0\u1680\u2003\u2028\u3000",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
    "\x7f \x7f",
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(Path(get_tokenizer_path(BYTE_TOKENIZER_FILE)).read_text())


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
    )
)
def test_chunked_encoding_matches_full_text_encoding(encoder, encode, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
        map(encode, texts)
    )


def test_chunked_encoding_matches_for_all_fragment_triples(encoder, encode):
    texts = list(map("".join, product([*FRAGMENTS, *"|<-_\r\x0b\0٣"], repeat=3)))
    ids, offsets = encoder.encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
        map(encode, texts)
    )


@pytest.mark.parametrize("unit", ["a\n", "漢字\n", "12;", '{"key":[1]}', "QUJD0"])
def test_long_text_without_spaces_is_tokenized_in_small_chunks(
    encoder, encode, monkeypatch, unit
):
    chunks, original = [], encoder._ask_library
    monkeypatch.setattr(
        encoder,
        "_ask_library",
        lambda tokenizer, texts: chunks.extend(texts) or original(tokenizer, texts),
    )
    assert encoder.encode(pa.array([unit * 5000]))[0].tolist() == encode(unit * 5000)
    assert max(map(len, chunks)) < 100


@pytest.mark.parametrize("added", [[], ["ing"], ["a1", "x\n"]])
def test_unicode_words_match_tokenizer_with_and_without_added_tokens(added):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER_FILE))
    tokenizer.add_tokens(added)
    text = "singing a1 box\n" + " ".join(
        f"a{chr(code_point)}{chr(code_point)}s" for code_point in range(0x500)
    )
    ids, _ = TextEncoder(tokenizer.to_str()).encode(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_chunk_cache_eviction_does_not_change_token_ids(encoder, encode, monkeypatch):
    monkeypatch.setattr(token_files, "MAX_REMEMBERED_BYTES", 5000)
    for text in [generate_text(seed % 2, 700) for seed in range(4)]:
        assert encoder.encode(pa.array([text]))[0].tolist() == encode(text)


def test_sample_documents_round_trip_with_offsets_and_checksums(
    spark, sample_dir, sample_docs, encode
):
    ids_by_doc = {
        doc["doc_id"]: [*encode(doc["text"]), 2]
        for doc in sorted(sample_docs, key=lambda doc: doc["doc_id"])
    }
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), start in zip(ids_by_doc.items(), starts)
    ]
    assert sorted(queries.token_files(spark, sample_dir).collect()) == expected


def test_edge_case_rows_produce_ordered_memory_mappable_stream(spark, tmp_path, encode):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, -3),
        (None, "no id"),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
    ]
    rows += [
        (2**62, "a b " * 600_000),
        *((doc_id, generate_text(doc_id, 30)) for doc_id in range(90, 10, -1)),
    ]
    output_dir = tmp_path / "token files"
    docs_df = with_conflicting_columns(documents(spark, rows))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            docs_df, str(output_dir), get_tokenizer_path(BYTE_TOKENIZER_FILE), end_id=9
        )
    # Simulate an orphaned file from a lost task, which is not listed in the manifest.
    (output_dir / "tokens-000000-lost.bin").write_bytes(b"\1\2\3")

    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    expected = [(doc_id, [*encode(text), 9]) for doc_id, text in rows]
    parts = pq.read_table(output_dir / "manifest").to_pylist()
    mapped_ids = []
    for part in parts:
        tokens = np.memmap(output_dir / f"{part['name']}.bin", "<u2", "r")
        offsets = np.memmap(output_dir / f"{part['name']}.idx", "<u8", "r")
        assert part["base"] == sum(map(len, mapped_ids)) and offsets[-1] == len(tokens)
        mapped_ids += [
            tokens[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ]
    assert len(parts) > 1 and mapped_ids == [ids for _, ids in expected]
    actual = read_token_files(spark, str(output_dir)).collect()
    assert [
        (row.doc_id, row.ids) for row in sorted(actual, key=lambda row: row.start)
    ] == expected
    with pytest.raises(FileExistsError):
        write_token_files(
            docs_df, str(output_dir), get_tokenizer_path(BYTE_TOKENIZER_FILE), end_id=9
        )


def test_supports_word_bpe_tokenizer_and_ids_wider_than_16_bits(spark, tmp_path):
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    write_token_files(
        documents(spark, ["Some  Words, here."]),
        str(tmp_path),
        tokenizer_path,
        end_id=70_000,
    )
    ids = [
        *Tokenizer.from_file(tokenizer_path)
        .encode("Some  Words, here.", add_special_tokens=False)
        .ids,
        70_000,
    ]
    assert read_token_files(spark, str(tmp_path)).collect() == [(0, 0, len(ids), ids)]


def test_uses_range_reads_when_memory_mapping_is_unavailable(
    spark, tmp_path, encode, monkeypatch
):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 20) for seed in range(20))]
    write_token_files(
        documents(spark, texts),
        str(tmp_path),
        get_tokenizer_path(BYTE_TOKENIZER_FILE),
        end_id=2,
    )
    monkeypatch.setattr(token_files, "IDS_PER_READ", 200)
    monkeypatch.delattr(pa, "memory_map")
    filesystem = fs.SubTreeFileSystem(str(tmp_path.parent), fs.LocalFileSystem())
    parts = pq.read_table(tmp_path / "manifest").to_pylist()
    batches = [
        batch for part in parts for batch in read_part(part, filesystem, tmp_path.name)
    ]
    assert len(batches) > len(parts)
    assert pa.Table.from_batches(batches)["ids"].to_pylist() == [
        [*encode(text), 2] for text in texts
    ]


def test_empty_input_reads_back_empty(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path),
        get_tokenizer_path(BYTE_TOKENIZER_FILE),
        end_id=2,
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
