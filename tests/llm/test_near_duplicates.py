"""Tests for near-duplicate clustering against a brute-force reference, and for set sketch properties."""

import random
import string
from itertools import combinations

import numpy as np
import pytest

from boardmood.llm import queries
from boardmood.llm.arrays import mix64, sizes_to_offsets
from boardmood.llm.components import connected_components
from boardmood.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from boardmood.llm.set_sketch import (
    compute_band_keys,
    choose_band_width,
    estimate_jaccard,
    merge,
    sketch_sets,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    assert_conflicting_columns_preserved,
    documents,
    edited,
    generate_words,
    with_conflicting_columns,
)


def find_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def cluster_by_brute_force(texts: dict, shingle_size: int):
    shingles = {}
    for doc_id, text in texts.items():
        words = WORD_PATTERN.findall(
            (text or "").translate(
                str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
            )
        )
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingles.items(), 2)
        if 0 < 80 * max(len(left), len(right)) <= 100 * min(len(left), len(right))
        and 180 * len(left & right) >= 80 * (len(left) + len(right))
    ]
    return sorted(
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in find_connected_components(shingles, edges).items()
    )


def sketches(*sets):
    return sketch_sets(
        mix64(np.concatenate(sets)),
        sizes_to_offsets([len(elements) for elements in sets]),
    )


def test_merged_sketches_equal_union_sketch_regardless_of_batch():
    left, right, union, empty = sketches(
        np.arange(3), np.arange(2, 600_000), np.arange(600_000), np.arange(0)
    )
    assert (merge(left, right) == union).all() and not empty.any()
    assert (sketches(np.arange(3))[0] == left).all()


@pytest.mark.parametrize(
    ("shared", "own", "other_own"),
    [(4, 1, 0), (80, 10, 10), (400, 100, 0), (100, 150, 50)],
)
def test_estimates_and_band_collision_rates_match_true_jaccard(shared, own, other_own):
    trials = 500
    true_jaccard = shared / (shared + own + other_own)
    left = sketches(
        *(np.arange(-own, shared) + 10_000 * n for n in range(1, trials + 1))
    )
    right = sketches(
        *(np.arange(shared + other_own) + 10_000 * n for n in range(1, trials + 1))
    )
    estimates = estimate_jaccard(
        left, right, np.full(trials, shared + own), np.full(trials, shared + other_own)
    )
    assert estimates.mean() == pytest.approx(true_jaccard, abs=0.01)
    assert estimates.std() <= 1.02 * (left == right).mean(1).std()
    band_width = choose_band_width(0.8)
    assert (
        compute_band_keys(left, band_width) == compute_band_keys(right, band_width)
    ).mean() == pytest.approx(true_jaccard**band_width, abs=0.015)


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7, 7),
        (999, 500),
        (-5, 2000),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect()
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_sample_document_clusters_match_brute_force(spark, sample_dir, sample_docs):
    expected = cluster_by_brute_force(
        {doc["doc_id"]: doc["text"] for doc in sample_docs}, 4
    )
    assert (
        sorted(queries.near_duplicate_groups(spark, sample_dir).collect()) == expected
    )


def test_large_clusters_chains_and_edge_cases_match_brute_force(spark, as_if_large):
    base = generate_words(1, 150)
    passage = generate_words(2, 80)
    long_doc = generate_words(3, 300_000)
    texts = [edited(base, seed % 9, seed) for seed in range(160)]
    texts += [edited(texts[seed], 1, 500 + seed) for seed in range(60)]
    texts += [passage + generate_words(100 + seed, 5 + seed % 30) for seed in range(90)]
    texts += [
        generate_words(4, 400)[start : start + 104] for start in range(0, 290, 10)
    ]
    texts += [generate_words(5, 104)[:size] for size in (104, 84)] + [
        generate_words(6, 104)[:n] for n in (104, 83)
    ]
    texts += [long_doc, edited(long_doc, 50, 7), long_doc[:100_000]]
    texts = (
        [" ".join(words) for words in texts]
        + 2 * EDGE_CASE_TEXTS
        + ["One two", "one\nTWO ", "one two three", "two one"]
    )
    random.Random(0).shuffle(texts)
    clusters = find_near_duplicates(documents(spark, texts)).collect()
    assert sorted(clusters) == cluster_by_brute_force(dict(enumerate(texts)), 5)


def test_deduplication_handles_null_and_duplicate_ids_and_preserves_columns(spark):
    rows = [
        (None, "a b"),
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (3, None),
        (4, None),
        (5, "c"),
        (5, "d"),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert sorted(map(repr, (row[:2] for row in deduplicated))) == sorted(
        map(repr, rows[:3] + rows[5:])
    )
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_table_returns_no_clusters(spark):
    clusters_df = find_near_duplicates(documents(spark, []))
    assert (
        clusters_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
        and clusters_df.isEmpty()
    )


def test_rejects_invalid_similarity_config():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)
