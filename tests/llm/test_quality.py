"""Tests for the quality classifier and the weighted quality rules."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from boardmood.llm import quality_classifier, quality_rules, queries
from boardmood.llm.inputs import held_out
from boardmood.llm.network import fit_temperature, fit_network, sigmoid
from boardmood.llm.quality_classifier import (
    DIMENSIONS,
    fit_quality_model,
    learn_word_vectors,
    embed_texts,
    with_quality_score,
)
from boardmood.llm.quality_rules import (
    QualityRule,
    fit_vote_model,
    with_quality_verdict,
    with_statistics,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    assert_conflicting_columns_preserved,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_metrics(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    window_counts = Counter(windows)
    n_repeat_words = len(
        {
            pos
            for start, window in enumerate(windows)
            if window_counts[window] > 1
            for pos in range(start, start + 8)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    ]


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).uniform(-1, 1, (3000, 2))
    targets = (points[:, 0] * points[:, 1] > 0).astype(float)
    network = fit_network(points[:2000], targets[:2000])
    assert (
        np.mean((network.probabilities(points[2000:]) > 0.5) == targets[2000:]) > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, 1.0 * (rng.random(20_000) < sigmoid(logits))
    ) == pytest.approx(3, rel=0.06)


def test_words_with_same_context_get_similar_vectors(spark):
    texts = [
        "the cat sleeps",
        "the dog sleeps",
        "one cat eats",
        "one dog eats",
        "sleeps rain the",
        "eats rain one",
    ]
    cat, dog, rain = embed_texts(
        pa.array(["cat", "dog", "rain"]), learn_word_vectors(documents(spark, texts))
    )[:, :DIMENSIONS]
    assert cat @ dog == pytest.approx(1) and cat @ rain < 0.5


def index_vector(hashed: int) -> np.ndarray:
    vector = np.zeros(DIMENSIONS)
    for block, byte in enumerate(int(hashed).to_bytes(8, "little")[:4]):
        vector[16 * block + byte % 16] = 1 if byte >= 128 else -1
    return vector


def test_scores_match_reference_random_indexing_and_forward_pass(spark):
    texts = [generate_text(seed, 5 + seed, "ab") for seed in range(30)] + [
        "",
        "a a a ###",
    ]
    hashed_texts = [
        list(zip(*quality_classifier._hash_words_and_shapes(pa.array([text]))[:2]))
        for text in texts
    ]
    context_vectors = np.zeros((quality_classifier.NUM_BUCKETS, DIMENSIONS))
    for words in hashed_texts:
        for left, right in zip(words, words[1:]):
            context_vectors[left[0] >> 50] += sum(map(index_vector, right))
            context_vectors[right[0] >> 50] += sum(map(index_vector, left))[::-1]
    context_vectors /= np.maximum(
        np.linalg.norm(context_vectors, axis=1, keepdims=True), 1
    )

    docs = documents(spark, texts)
    model = fit_quality_model(
        docs, docs.selectExpr("doc_id", "int(doc_id > 15) AS quality")
    )
    network = model.network
    for words, row in zip(
        hashed_texts, sorted(with_quality_score(docs, model).collect()), strict=True
    ):
        index_vectors, sums = [index_vector(word) for word, _ in words], np.zeros(
            2 * DIMENSIONS
        )
        for word, shape in words:
            sums += np.append(context_vectors[word >> 50], index_vector(shape))
        sums = np.append(
            sums,
            [
                np.linalg.norm(sum(index_vectors)),
                sum(a @ b for a, b in zip(index_vectors, index_vectors[1:])) / 4,
            ],
        )
        features = (
            np.append(sums / max(len(words), 1), math.log(1 + len(words)) / 10)
            - network.center
        )
        hidden_units = zip(
            network.hidden_weights.T, network.hidden_bias, network.output_weights
        )
        logit = network.output_bias[0] + sum(
            output_weight * max(features @ weights + bias, 0)
            for weights, bias, output_weight in hidden_units
        )
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-logit / network.temperature)), abs=1e-4
        )


def test_scores_held_out_documents_accurately_without_label_leakage(
    spark, sample_dir, sample_quality, tmp_path
):
    rows = sorted(queries.quality_scores(spark, sample_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    eval_pairs = [
        (sample_quality[row.doc_id], row)
        for row in rows
        if row.held_out and row.doc_id in sample_quality
    ]
    for quality in 0, 1:
        assert (
            np.mean(
                [
                    row.predicted == quality
                    for label, row in eval_pairs
                    if label == quality
                ]
            )
            >= 0.85
        )
    assert np.mean([(row.score - label) ** 2 for label, row in eval_pairs]) < 0.03

    docs, labels = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    docs.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_quality = when(held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rescored_rows = sorted(queries.quality_scores(spark, str(tmp_path)).collect())
    assert [row.score for row in rescored_rows] == pytest.approx(
        [row.score for row in rows], abs=1e-8
    )


def test_scoring_handles_edge_case_rows_and_labels_without_shuffle(spark):
    texts = [
        generate_text(n, 60) if n % 2 else generate_text(n, 60).replace(" ", "### ")
        for n in range(40)
    ]
    long_text = generate_text(1, 5000) + " junk###" * 400_000
    rows = [
        *enumerate(texts),
        (1, texts[1]),
        (3, texts[5]),
        (50, long_text),
        *((None, text) for text in EDGE_CASE_TEXTS * 2),
    ]
    labels = [(n, n % 2) for n in range(30)] + [(1, 1), (None, 1), (31, None), (999, 0)]
    docs = with_conflicting_columns(documents(spark, rows))
    model = fit_quality_model(
        docs,
        spark.createDataFrame(labels, "doc_id bigint, quality int"),
        max_examples=25,
    )
    scored_df = with_quality_score(docs, model)
    scored_rows = scored_df.collect()
    assert len(scored_rows) == len(rows) and "Exchange" not in get_physical_plan(
        scored_df
    )
    assert all(
        round(row.score) == row.doc_id % 2
        for row in scored_rows
        if row.doc_id is not None
    )
    assert len({(row.text or "", row.score) for row in scored_rows}) == len(
        {row.text or "" for row in scored_rows}
    )
    assert_conflicting_columns_preserved(scored_rows, "score")


def test_score_defaults_to_one_half_without_training_data(spark):
    model = fit_quality_model(
        documents(spark, []), spark.createDataFrame([], "doc_id bigint, quality int")
    )
    assert [
        row.score
        for row in with_quality_score(
            documents(spark, ["words", None]), model
        ).collect()
    ] == [0.5, 0.5]
    assert with_quality_score(documents(spark, []), model).collect() == []


def test_sample_metrics_are_exact_and_verdicts_match_labels(
    spark, sample_dir, sample_docs, sample_quality
):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    assert {
        doc_id: [row[name] for name in BASE_COLUMNS]
        for doc_id, row in rows_by_id.items()
    } == {doc["doc_id"]: compute_base_metrics(doc["text"]) for doc in sample_docs}
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())
    for quality in 0, 1:
        verdicts = [
            rows_by_id[doc_id].kept
            for doc_id, label in sample_quality.items()
            if label == quality and not rows_by_id[doc_id].base_failed
        ]
        assert np.mean(verdicts) == pytest.approx(quality, abs=0.03)


def test_edge_case_metrics_are_exact_and_single_failed_rule_does_not_reject(spark):
    phrase = "a b c d e f g h"
    edge_cases = [
        *EDGE_CASE_TEXTS * 2,
        "x\n \n \nx\nx\r\n\n\ny",
        f"{phrase} i {phrase}",
        "a " * 8,
        "a " * 9,
        generate_text(1, 50_000) * 8,
    ]
    good_texts = [generate_text(seed, 20 + seed) for seed in range(60)] + [
        generate_text(5, 100).replace(".", "")
    ]
    bad_texts = [generate_text(seed, 50).replace(" ", "$$$ ") for seed in range(10)]
    stats_df = with_statistics(
        with_conflicting_columns(
            documents(spark, [(None, t) for t in edge_cases + good_texts + bad_texts])
        )
    )
    rows = with_quality_verdict(stats_df, fit_vote_model(stats_df)).collect()
    assert all(
        [row[name] for name in BASE_COLUMNS] == compute_base_metrics(row.text)
        for row in rows
    )
    assert [row.kept for row in rows] == [False] * len(edge_cases) + [True] * len(
        good_texts
    ) + [False] * 10
    assert_conflicting_columns_preserved(rows, "kept")


def test_recovers_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = [0.95, 0.9, 0.85, 0.75, 0.65, 0.55]
    is_good = rng.random(20_000) < 0.7
    votes = {
        f"r{n}": (is_good == (rng.random(len(is_good)) < accuracy)).astype(float)
        for n, accuracy in enumerate(accuracies)
    }
    table = pa.table(
        {
            name: pa.array(rule_votes, mask=rng.random(len(is_good)) < 0.2)
            for name, rule_votes in votes.items()
        }
    )
    model = fit_vote_model(
        spark.createDataFrame(table),
        [QualityRule(name, name, (1, 1), (1, 1)) for name in votes],
    )
    assert list(model.accuracies().values()) == pytest.approx(accuracies, abs=0.02)
    assert model.prior == pytest.approx(0.7, abs=0.02)


@pytest.mark.parametrize("collected_votes", [10**6, 0])
def test_vote_model_with_many_rules_matches_per_document_em(
    spark, monkeypatch, collected_votes
):
    monkeypatch.setattr(quality_rules, "MAX_COLLECTED_VOTES", collected_votes)
    rng = np.random.default_rng(0)
    pseudocounts = [[3.0, 2.0, 5.0], [0.2, 1.0, 8.8]]
    vote_matrix = [
        rng.choice(3, 14, p=[0.05, 0.1, 0.85] if n % 3 else [0.5, 0.2, 0.3]).tolist()
        for n in range(150)
    ] * 2
    prior, rates = (
        0.5,
        np.array([[class_counts] * 14 for class_counts in pseudocounts]) / 10,
    )
    for _ in range(3):
        counts = np.array([[class_counts] * 14 for class_counts in pseudocounts])
        n_good = 0
        for votes in vote_matrix:
            likelihood_bad, likelihood_good = (
                math.prod(class_rates[rule, vote] for rule, vote in enumerate(votes))
                for class_rates in rates
            )
            posterior = (
                prior
                * likelihood_good
                / (prior * likelihood_good + (1 - prior) * likelihood_bad)
                if 0 in votes
                else 1
            )
            n_good += posterior
            for rule, vote in enumerate(votes):
                counts[:, rule, vote] += 1 - posterior, posterior
        prior, rates = (n_good + 1) / (len(vote_matrix) + 2), counts / counts.sum(
            2, keepdims=True
        )

    table = pa.table(
        {
            f"r{rule}": [[0.0, None, 1.0][vote] for vote in rule_votes]
            for rule, rule_votes in enumerate(zip(*vote_matrix))
        }
    )
    rules = [QualityRule(name, name, (1, 1), (1, 1)) for name in table.column_names]
    model = fit_vote_model(spark.createDataFrame(table), rules, max_steps=3)
    assert model.prior == pytest.approx(prior) and model.rates == pytest.approx(rates)


def test_empty_table_returns_no_verdicts(spark):
    stats_df = with_statistics(documents(spark, []))
    assert with_quality_verdict(stats_df, fit_vote_model(stats_df)).collect() == []
