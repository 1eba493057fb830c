"""Tests for spelling groups against a brute-force reference, and for trie node IDs. All words are synthetic."""

import random
from bisect import bisect_right
from collections import Counter, defaultdict
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_repeat, explode, lit

from boardmood.llm import queries, tries
from boardmood.llm.spellings import SpellingRule, group_spellings, extract_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    write_documents,
)


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    prefix_length = len(commonprefix((shorter, longer)))
    return (
        left != right
        and longer[prefix_length + 1 :]
        == shorter[prefix_length + (len(left) == len(right)) :]
    )


def compute_reference_groups(counts: dict, rule: SpellingRule) -> list[tuple]:
    counts = {
        word: n
        for word, n in counts.items()
        if len(word or "") >= rule.min_length and n >= rule.min_count
    }
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    preferred_forms = {
        word: other
        for word, other in top_neighbour.items()
        if counts[other] >= rule.min_ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    rows = (
        (word, preferred_forms.get(word), find_root(word), n, len(neighbours[word]))
        for word, n in counts.items()
    )
    return sorted((*row, counts.get(row[1])) for row in rows)


def create_occurrences_df(spark, counts: dict):
    counts_df = spark.createDataFrame(list(counts.items()), "word string, n int")
    return with_conflicting_columns(
        counts_df.withColumn("id", explode(array_repeat(lit(0), "n")))
    )


@settings(deadline=None, database=None)
@given(
    st.sets(st.text("abé", min_size=1, max_size=6)),
    st.sets(st.text("abé", max_size=4), max_size=5),
)
def test_node_ids_map_one_to_one_to_prefixes_for_any_range_boundaries(
    words, boundaries
):
    boundaries, ranges, paths = sorted(boundaries | {""}), defaultdict(list), {}
    for word in sorted(words):
        ranges[bisect_right(boundaries, word) - 1].append(word)
    for range_id, range_words in ranges.items():
        paths |= zip(
            range_words, tries.iter_shared_paths(range_words, range_id, boundaries)
        )
    prefix_nodes = {
        (word[:depth], node)
        for word, path in paths.items()
        for depth, node in enumerate(path)
    }
    assert (
        len(prefix_nodes)
        == len(dict(prefix_nodes))
        == len({node for _, node in prefix_nodes})
    )
    assert all(
        len(paths[word]) > len(commonprefix((word, other)))
        for word in words
        for other in words - {word}
    )


def test_dense_vocabulary_groups_match_brute_force(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(tries, "WORDS_PER_RANGE", 20)
    rng = random.Random(0)
    rule = SpellingRule(min_length=1, min_count=2)
    words = ("".join(rng.choices("abÿ￿😀", k=rng.randint(0, 6))) for _ in range(1500))
    counts = {word: rng.choice([1, 2, 2, 3, 4, 8, 16, 40]) for word in words} | {
        None: 5
    }
    assert sorted(
        group_spellings(create_occurrences_df(spark, counts), rule).collect()
    ) == compute_reference_groups(counts, rule)


def test_handles_long_chains_long_words_doubled_letters_and_ties(spark):
    chain_counts = {"chain" + "s" * step: 3 << step for step in range(10)}
    long_word_counts = {
        "x" * 50_000: 3,
        "x" * 50_001: 6,
        "x" * 25_000 + "y" + "x" * 24_999: 3,
    }
    counts = (
        chain_counts
        | long_word_counts
        | {
            "ballon": 3,
            "balloon": 6,
            "tiedx": 3,
            "tiedb": 6,
            "tieda": 6,
            "alone": 9,
            "tiedz": 2,
        }
    )
    rows = {
        row.word: row[1:]
        for row in group_spellings(create_occurrences_df(spark, counts)).collect()
    }
    assert sorted(
        (word, *row) for word, row in rows.items()
    ) == compute_reference_groups(counts, SpellingRule())
    assert rows["chain"] == ("chains", "chain" + "s" * 9, 3, 1, 6)
    assert rows["ballon"] == ("balloon", "balloon", 3, 1, 6)
    assert rows["tiedx"] == ("tieda", "tieda", 3, 2, 6)
    assert rows["alone"] == (None, "alone", 9, 0, None)


def test_extracts_runs_of_latin_letters_as_words(spark):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS[:5], (None, "ÉCOLE d'été2×3 Āb"), (3, "a")])
    )
    expected = [
        (3, "a"),
        (3, "a"),
        (None, "École"),
        (None, "d"),
        (None, "été"),
        (None, "×"),
        (None, "b"),
    ]
    assert Counter(map(tuple, extract_words(docs).collect())) == Counter(expected)


def test_empty_table_returns_no_spelling_groups(spark, tmp_path):
    groups_df = queries.spelling_groups(spark, write_documents(tmp_path, []))
    assert (
        groups_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        and groups_df.isEmpty()
    )


def test_rejects_min_ratio_that_allows_cycles():
    with pytest.raises(ValueError, match="commoner"):
        SpellingRule(min_ratio=1)
