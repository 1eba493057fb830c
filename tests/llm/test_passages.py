"""Tests for duplicate passage removal and compact windows against brute-force references."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boardmood.llm import queries, shelves
from boardmood.llm.arrays import sizes_to_offsets, to_binary_array
from boardmood.llm.compact_windows import (
    find_quorum_intervals,
    build_compact_windows,
    find_window_repeats,
    find_covered_spans,
)
from boardmood.llm.passage_search import PassageSearch
from boardmood.llm.passages import remove_word_spans, find_passages, remove_passages
from boardmood.llm.texts import hash_lowercase_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    assert_conflicting_columns_preserved,
    documents,
    edited,
    generate_words,
    with_conflicting_columns,
)


def tokenize_lowercase(text):
    return [word.encode().lower() for word in WORD_PATTERN.findall(text or "")]


def find_duplicate_word_positions(texts: dict, width: int) -> dict:
    """Map each document to the word positions covered by a ``width``-word window also found in an earlier document."""
    seen, positions = set(), {}
    for doc_id, words in sorted(
        (doc_id, tokenize_lowercase(text)) for doc_id, text in texts.items()
    ):
        windows = [
            hash(tuple(words[start : start + width]))
            for start in range(len(words) - width + 1)
        ]
        positions[doc_id] = {
            pos
            for start, window in enumerate(windows)
            if window in seen
            for pos in range(start, start + width)
        }
        seen.update(windows)
    return positions


def get_removed_positions(row) -> set:
    return {
        pos
        for passage in row.passages
        for pos in range(passage.first_word, passage.end_word)
    }


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=25), min_size=1, max_size=4),
    st.integers(1, 6),
)
def test_each_long_enough_subsequence_maps_to_one_window_centered_on_its_minimum(
    rows, width
):
    values = np.array(sum(rows, []), int)
    offsets = sizes_to_offsets([len(row) for row in rows])
    subsequences = [
        (first, last, center)
        for left, center, right in zip(*build_compact_windows(values, offsets, width))
        for first in range(left, center + 1)
        for last in range(max(center, first + width - 1), right)
    ]
    assert sorted(subsequences) == [
        (first, last, first + values[first : last + 1].argmin())
        for start, end in zip(offsets, offsets[1:])
        for first in range(start, end)
        for last in range(first + width - 1, end)
    ]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 3), max_size=20), min_size=1, max_size=4),
    st.integers(1, 7),
)
def test_each_token_repeat_is_reported_once_per_window(rows, width):
    tokens = np.array(sum(rows, []), np.uint64)
    offsets = sizes_to_offsets([len(row) for row in rows])
    repeats = zip(*find_window_repeats(tokens, offsets, width))
    assert sorted(
        (start, tokens[pos], occurrence)
        for pos, occurrence, *span in repeats
        for start in range(*span)
    ) == [
        (start, token, occurrence)
        for first, end in zip(offsets, offsets[1:])
        for start in range(first, end - width + 1)
        for token, count in sorted(Counter(tokens[start : start + width]).items())
        for occurrence in range(2, count + 1)
    ]


def test_covered_spans_require_enough_overlapping_intervals_per_group():
    group, start, end = np.array(
        [[0, 0, 10], [0, 5, 8], [0, 8, 20], [1, 0, 30], [2, 1, 4], [2, 3, 9]]
    ).T
    assert np.array(find_covered_spans(group, start, end, 2)).T.tolist() == [
        [0, 5, 10],
        [2, 3, 4],
    ]


def test_quorum_counts_overlapping_intervals_of_same_voter_once():
    voter, start, end = np.array([[7, 0, 10], [7, 2, 12], [8, 11, 20], [9, 30, 40]]).T
    assert np.array(
        find_quorum_intervals(0 * voter, voter, start, end, 2)
    ).T.tolist() == [[1, 11, 12], [2, 11, 12]]


def test_span_removal_preserves_other_words_and_line_breaks():
    assert remove_word_spans("a b c\nd  e f g", [(1, 3), (5, 6)]) == "a\nd  e g"
    assert remove_word_spans(" a b c ", [(0, 1), (2, 3)]) == "b"
    assert remove_word_spans(" a b ", [(0, 2)]) == ""


def test_removes_duplicate_passages_and_keeps_novel_text_in_sample_documents(
    spark, sample_dir, sample_docs
):
    texts = {doc["doc_id"]: doc["text"] for doc in sample_docs}
    exact_matches = find_duplicate_word_positions(texts, 50)
    shingle_matches = find_duplicate_word_positions(texts, 5)
    rows = queries.repeated_passages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        removed = get_removed_positions(row)
        assert (
            exact_matches[row.doc_id] <= removed and len(removed) == row.n_removed_words
        )
        assert len(removed - shingle_matches[row.doc_id]) <= 0.05 * len(removed)
        assert all(passage.source_id < row.doc_id for passage in row.passages)
        assert WORD_PATTERN.findall(row.text) == [
            w
            for pos, w in enumerate(WORD_PATTERN.findall(texts[row.doc_id]))
            if pos not in removed
        ]
        assert row.has_repeat or row.text == texts[row.doc_id]


def test_removes_injected_passages_exactly_and_preserves_edge_case_rows(
    spark, as_if_large
):
    common, original, long_doc, shadowed = (
        generate_words(seed, n) for seed, n in enumerate([50, 400, 300_000, 50])
    )
    near_duplicate = (
        original[:100]
        + ["changed"]
        + original[101:200]
        + ["added"]
        + original[200:300]
        + original[301:]
    )
    injected = {doc_id: common for doc_id in range(10, 70)}
    injected |= {
        70: original,
        71: near_duplicate,
        72: long_doc,
        73: long_doc[-5000:],
        74: common[:49],
    }
    # The earliest document sharing the shadowed passage's min-hashes differs from it in the first and last words.
    injected |= {80: ["other"] + shadowed[1:-1] + ["other"], 81: shadowed, 82: shadowed}
    texts = {
        doc_id: " ".join(
            generate_words(100 + doc_id, doc_id)
            + words
            + generate_words(900 + doc_id, 20)
        )
        for doc_id, words in injected.items()
    }
    repetitive_text = "again " * 5000
    rows = [
        *texts.items(),
        (90, repetitive_text),
        (91, repetitive_text.upper()),
        (69, texts[69]),
        (68, "0 other"),
        (None, texts[10]),
    ]
    rows += list(enumerate(2 * EDGE_CASE_TEXTS, 200))
    actual = remove_passages(with_conflicting_columns(documents(spark, rows))).collect()

    expected = [(doc_id, doc_id, doc_id + 50, 10) for doc_id in [*range(11, 70), 69]]
    expected += [
        (71, 71, 471, 70),
        (73, 73, 5073, 72),
        (82, 82, 132, 81),
        (91, 0, 5000, 90),
    ]
    assert (
        sorted((row.doc_id, *passage) for row in actual for passage in row.passages)
        == expected
    )
    assert len(actual) == len(rows) and all(
        row.passages or row[:2] in rows for row in actual
    )
    assert [row.text for row in actual if row.doc_id == 91] == [""]
    assert_conflicting_columns_preserved(actual)


def test_detects_near_duplicates_at_threshold_but_not_below(spark):
    def pad_passage(seed, words):
        return " ".join(
            generate_words(-seed, 30) + words + generate_words(-seed - 5000, 30)
        )

    texts = []
    for trial in range(1, 301):
        # One changed word leaves 41 of 46 shingles, a similarity of 0.804; two leave 0.64.
        passage = generate_words(10_000 + trial, 50)
        one_edit, two_edits = (
            passage[:25] + ["x"] + passage[26:],
            passage[:12] + ["y"] + passage[13:38] + ["z"] + passage[39:],
        )
        texts += [
            pad_passage(3 * trial + variant, words)
            for variant, words in enumerate([passage, one_edit, two_edits])
        ]
    matched_variants = [
        row.doc_id % 3 for row in find_passages(documents(spark, texts)).collect()
    ]
    assert set(matched_variants) == {1} and len(matched_variants) >= 0.98 * 300


def pad_with_random_words(seed: int, words: list[str], prefix_length: int = 30) -> str:
    return " ".join(
        generate_words(50_000 + seed, prefix_length)
        + words
        + generate_words(60_000 + seed, 30)
    )


def test_compares_whole_passage_when_no_fifty_word_window_matches(spark):
    # Two adjacent changed words leave 48 of 54 shingles in 58 words, a similarity of exactly 0.8; 57 words fall short.
    cases = [(size, ["x", "y"], 30) for size in range(50, 101)]
    cases += [(90, ["x", "y", "z", "w"], 30), (90, [], 30), (100, ["x", "y"], 1000)]
    texts, expected = [], []
    for size, replacement, prefix_length in cases:
        source_id = len(texts)
        passage = generate_words(20_000 + len(texts), size)
        copy = passage[: size // 2 - 1] + replacement + passage[size // 2 + 1 :]
        texts += [
            pad_with_random_words(source_id, passage, prefix_length + 7),
            pad_with_random_words(source_id + 1, copy, prefix_length),
        ]
        expected += [
            (source_id + 1, source_id, prefix_length, prefix_length + len(copy))
        ] * (size >= 58)
    passages_df = find_passages(documents(spark, texts)).select(
        "doc_id", "source_id", "first", "end"
    )
    assert sorted(passages_df.collect()) == expected


def test_finds_near_duplicate_source_despite_earlier_fragments(spark):
    texts, expected = [], []
    for size in range(60, 100):
        passage, replacement = (
            generate_words(30_000 + size, size),
            ["x", "y"][: 1 + size % 2],
        )
        # Every shingle first appears in several documents whose excerpts are too short to match.
        fragments = [
            passage[start : start + 20] for start in range(0, size - 10, 10)
        ] * 3
        copy = (
            passage[: size // 2] + replacement + passage[size // 2 + len(replacement) :]
        )
        texts += [
            pad_with_random_words(doc_id, words)
            for doc_id, words in enumerate([*fragments, passage, copy], len(texts))
        ]
        expected += [(len(texts) - 1, len(texts) - 2, 30, 30 + size)]
    passages_df = find_passages(documents(spark, texts)).select(
        "doc_id", "source_id", "first", "end"
    )
    assert sorted(passages_df.collect()) == expected


def test_near_duplicate_match_extends_beyond_frequently_quoted_prefix(
    spark, as_if_large
):
    passage = generate_words(40_000, 100)
    quotes = [passage[:80]] * 30 + [passage[70:]]
    texts = [
        pad_with_random_words(*args)
        for args in enumerate([*quotes, passage, passage[:80] + ["x"] + passage[81:]])
    ]
    passages_df = find_passages(documents(spark, texts)).select(
        "doc_id", "first", "end"
    )
    assert sorted(passages_df.collect()) == [
        *((doc_id, 30, 110) for doc_id in [*range(1, 30), 31]),
        (32, 30, 130),
    ]


@pytest.mark.parametrize(
    "source, copy",
    [
        pytest.param("c " * 61, "c " * 30 + "x " + "c " * 30, id="one word"),
        pytest.param(
            "a " * 30 + "y " + "b " * 30, "a " * 30 + "x " + "b " * 30, id="two words"
        ),
    ],
)
def test_finds_source_of_highly_repetitive_near_duplicates(spark, source, copy):
    distractors = [[word] * 30 for word in "abc"] + [
        ["a"] * 9 + ["x"] + ["b"] * 9,
        ["c"] * 9 + ["x"] + ["c"] * 9,
    ]
    texts = [pad_with_random_words(*args) for args in enumerate(distractors)] + [
        source,
        copy,
    ]
    passages_df = find_passages(documents(spark, texts)).select(
        "doc_id", "source_id", "first", "end"
    )
    assert passages_df.collect() == [(6, 5, 0, 61)]


def find_near_duplicate_word_positions(texts: list[list[str]]) -> set:
    """Return ``(doc_id, position)`` for words in shingles shared by a 50-word window and its match in an earlier text."""
    shingle_positions = [
        {tuple(words[pos : pos + 5]): pos for pos in range(len(words) - 4)}
        for words in texts
    ]
    positions = set()
    for doc_id, doc_shingles in enumerate(shingle_positions):
        for source_shingles in shingle_positions[:doc_id]:
            shared = [
                (pos, source_shingles[shingle])
                for shingle, pos in doc_shingles.items()
                if shingle in source_shingles
            ]
            for start, (first, last) in enumerate(zip(shared, shared[40:])):
                if last[0] - first[0] < 46 and last[1] - first[1] < 46:
                    positions.update(
                        (doc_id, pos + offset)
                        for pos, _ in shared[start : start + 41]
                        for offset in range(5)
                    )
    return positions


def test_cluster_spanning_many_partitions_has_high_recall_against_brute_force(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(shelves, "SHELF_WORDS", 2000)
    variants = [edited(generate_words(1, 260), 12, seed) for seed in range(150)]
    rows = remove_passages(documents(spark, map(" ".join, variants))).collect()
    removed = {(row.doc_id, pos) for row in rows for pos in get_removed_positions(row)}
    expected = find_near_duplicate_word_positions(variants)
    assert len(expected) > 10_000 and len(removed & expected) >= 0.9 * len(expected)


def test_verified_pair_count_scales_linearly_with_cluster_size(monkeypatch):
    def count_verified_pairs(cluster_size: int) -> int:
        batch_sizes = []
        original_matches = shelves.SegmentPartition.matches
        words, offsets = hash_lowercase_words(
            pa.array([" ".join(edited(base, 12, seed)) for seed in range(cluster_size)])
        )
        zeros = np.zeros(cluster_size, int)
        packed_words = to_binary_array(words.astype(np.uint32), offsets)
        segments = pa.table(
            {
                "neighbourhood": zeros,
                "doc_id": np.arange(cluster_size),
                "origin": zeros,
                "words": packed_words,
            }
        )
        partition = shelves.SegmentPartition(segments, PassageSearch())
        monkeypatch.setattr(
            partition,
            "matches",
            lambda row, source: batch_sizes.append(len(row))
            or original_matches(partition, row, source),
        )
        partition.completed((zeros[:0],) * 4, zeros == 0, zeros == 0)
        return sum(batch_sizes)

    base = generate_words(1, 260)
    assert count_verified_pairs(300) < 2.5 * count_verified_pairs(150) < 3000


def test_empty_table_returns_no_passages(spark):
    result_df = remove_passages(documents(spark, []))
    assert result_df.columns == ["doc_id", "text", "passages"] and result_df.isEmpty()
