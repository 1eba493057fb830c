"""Tests for greedy string tiling against a reference implementation, and for detecting injected benchmark passages."""

import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boardmood.llm import decontamination, queries
from boardmood.llm.decontamination import (
    drop_contaminated,
    find_benchmark_matches,
    with_contamination,
)
from boardmood.llm.tiling import greedy_string_tiling
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_words,
    with_conflicting_columns,
)

ITEM = generate_words(1, 40)
OTHER_ITEM = generate_words(2, 40)
TOKENS = st.integers(-1, 1)
TOKENS_AND_GAPS = st.sampled_from([-1, 0, 1, 1, None])


def compute_reference_tiles(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []

    def get_match_length(i, j):
        pairs = zip([*pattern[i:], "end"], [*text[j:], None])
        return next(
            n
            for n, (pattern_token, text_token) in enumerate(pairs)
            if pattern_token != text_token
        )

    while pattern and text:
        matches = (
            (i, j, get_match_length(i, j))
            for i in range(len(pattern))
            for j in range(len(text))
        )
        i, j, size = max(matches, key=lambda match: match[2])
        if size < min_match:
            break
        tiles.append((i, j, size))
        pattern[i : i + size], text[j : j + size] = ["marked"] * size, [None] * size
    return tiles


@pytest.fixture
def benchmark(spark):
    items = [
        (5, ITEM),
        (5, ITEM),
        (6, ITEM),
        (None, OTHER_ITEM),
        (7, ["a", "b", "c"]),
        (8, list("uvwxyz")),
        (9, []),
    ]
    rows = [(item_id, " ".join(words)) for item_id, words in items] + [(10, None)]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "item_id int, text string")
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(TOKENS, max_size=25),
    st.lists(TOKENS_AND_GAPS, max_size=35),
    st.integers(1, 4),
)
def test_tiling_matches_reference_implementation(pattern, text, min_match):
    assert greedy_string_tiling(pattern, text, min_match) == compute_reference_tiles(
        pattern, text, min_match
    )


def test_tiling_avoids_quadratic_comparisons_on_repeated_token():
    class ReadCountingList(list):
        reads = 0

        def __getitem__(self, index):
            self.reads += 1
            return super().__getitem__(index)

    text = ReadCountingList([1] * 5000)
    assert greedy_string_tiling([1] * 200 + list(range(2, 202)), text, 4) == [
        (0, 0, 200)
    ]
    assert text.reads < 20 * len(text)


def test_benchmark_overlap_matches_pairwise_tiling_on_sample(
    spark, sample_dir, sample_docs
):
    def tokenize(text):
        return [hash(word) for word in re.findall(r"[^\W_]+", text.lower())]

    def get_ngrams(tokens):
        return set(zip(tokens, tokens[1:], tokens[2:], tokens[3:]))

    benchmark_rows = pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    items = [
        (item["item_id"], tokenize(item["text"]), get_ngrams(tokenize(item["text"])))
        for item in benchmark_rows
    ]
    expected = []
    for doc in sample_docs:
        doc_tokens, matches = tokenize(doc["text"]), []
        doc_ngrams = get_ngrams(doc_tokens)
        for item_id, item, item_ngrams in items:
            n_covered = (
                sum(size for *_, size in greedy_string_tiling(item, doc_tokens, 4))
                if item_ngrams & doc_ngrams
                else 0
            )
            if 2 * n_covered >= len(item) and n_covered >= 10:
                matches.append((-n_covered / len(item), item_id))
        neg_coverage, item_id = min(matches, default=(0.0, None))
        expected.append((doc["doc_id"], bool(matches), item_id, -neg_coverage))
    assert sorted(queries.benchmark_overlap(spark, sample_dir).collect()) == sorted(
        expected
    )
    assert 0 < sum(flagged for _, flagged, *_ in expected) < len(expected) / 10


def test_detects_reordered_reformatted_and_partial_items_among_edge_cases(
    spark, benchmark, as_if_large
):
    chunks = [" ".join(ITEM[i : i + 5]) for i in range(0, 40, 5)]
    random.Random(0).shuffle(chunks)
    filler = " ".join(generate_words(3, 400_000))
    expected = {
        " and then ".join(chunks): (True, 5, 1.0),
        ",\n".join(ITEM).upper(): (True, 5, 1.0),
        f"{filler} {' '.join(ITEM)}": (True, 5, 1.0),
        " ".join(ITEM[:20]): (True, 5, 0.5),
        " ".join(ITEM[:19] * 5): (False, None, 0.0),
        " ".join(reversed(ITEM)): (False, None, 0.0),
        " ".join(ITEM[:24] + OTHER_ITEM[:30]): (True, None, 0.75),
        "a b u v w x y c": (False, None, 0.0),
        "a b c u v w x y": (True, 7, 1.0),
        "u v w x y z": (True, 8, 1.0),
    } | dict.fromkeys(EDGE_CASE_TEXTS, (False, None, 0.0))
    rows = [(doc_id, text) for text in expected for doc_id in (None, 1, 1)]
    rows += [(doc_id, " ".join(ITEM[:20])) for doc_id in range(100)]
    actual = with_contamination(
        with_conflicting_columns(documents(spark, rows)), benchmark
    ).collect()
    assert len(actual) == len(rows)
    assert all(
        (row.contaminated, row.item_id, row.coverage) == expected[row.text]
        for row in actual
    )
    assert_conflicting_columns_preserved(actual)


def test_detects_items_across_unicode_variants_and_unspaced_scripts(spark):
    # Synthetic items: one with many apostrophes, one in Han characters, and one consisting of a single word.
    quoted = " ".join(f"l'{word}'s" for word in ITEM)
    han = "".join(map(chr, range(0x4E00, 0x4E32)))
    items = spark.createDataFrame(
        list(enumerate([quoted, han, "Confiné"])), "item_id int, text string"
    )
    expected = {
        quoted.replace("'", "\N{RIGHT SINGLE QUOTATION MARK}"): 0,
        quoted.replace("'", "\N{MODIFIER LETTER APOSTROPHE}").replace(
            " ", "\N{NO-BREAK SPACE}"
        ): 0,
        "«"
        + quoted.replace(" ", "\N{EM DASH}").replace("e", "e\N{SOFT HYPHEN}")
        + "»": 0,
        han: 1,
        f"山水{han[25:]}，火{han[:25]}。": 1,
        han[:24]: None,
        "\N{FULLWIDTH LATIN CAPITAL LETTER C}on\N{LATIN SMALL LIGATURE FI}ne\N{COMBINING ACUTE ACCENT}…": 2,
        "confine confinés": None,
    }
    actual = with_contamination(documents(spark, expected), items).collect()
    assert {row.text: row.item_id for row in actual} == expected and {
        row.coverage for row in actual
    } == {0, 1}


def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    join_row_counts = []
    original_lookup = decontamination.lookup

    def lookup_spy(*args):
        join_row_counts.append(original_lookup(*args).count())
        return original_lookup(*args)

    monkeypatch.setattr(decontamination, "lookup", lookup_spy)
    texts = [
        "Which of the following is true about " + " ".join(generate_words(seed, 20))
        for seed in range(600)
    ]
    items = spark.createDataFrame(
        list(enumerate(texts[:300])), "item_id int, text string"
    )
    assert [
        row[:2]
        for row in find_benchmark_matches(
            documents(spark, texts[299:]), items
        ).collect()
    ] == [(0, 299)]
    assert max(join_row_counts) < 5 * 300


def test_reports_tiles_and_drops_contaminated_rows(spark, benchmark):
    reordered_text = " ".join(
        ["one", "two", *OTHER_ITEM[25:], "three", *OTHER_ITEM[:25]]
    )
    docs = documents(
        spark, [(1, reordered_text), (1, "clean"), (None, reordered_text), (None, None)]
    )
    matches = find_benchmark_matches(docs.filter("doc_id = 1"), benchmark).collect()
    assert matches == [(1, None, 1.0, [(0, 18, 25), (25, 2, 15)])]
    assert drop_contaminated(docs, benchmark).collect() == [(1, "clean"), (None, None)]


def test_empty_tables(spark, benchmark):
    assert with_contamination(documents(spark, []), benchmark).collect() == []
    assert (
        drop_contaminated(
            documents(spark, [" ".join(ITEM)]), benchmark.limit(0)
        ).count()
        == 1
    )
