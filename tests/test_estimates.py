"""Check that approximate results stay within their documented error bounds."""

import math
import random
from collections import Counter, defaultdict
from datetime import date

import pytest

from boardmood.operators.estimates import (
    QUANTILES,
    sample_per_day,
    estimate_sentiment_shares,
)
from boardmood.queries import analysis, analysis_sql, reports, terms, terms_sql
from boardmood.sources.tables import read_table
from tests.odd_tables import NOON, write_tables
from tests.support import create_counting_model, run_duckdb_query, read_table_rows


@pytest.fixture(scope="module")
def long_tail_dir(tmp_path_factory):
    """Write synthetic articles whose term cardinality is several times the sketch capacity."""
    rng = random.Random(5)
    posts = [
        {
            "row_id": i,
            "created_at": NOON,
            "author": f"a{i // 2}",
            "sentiment_label": "Positive",
        }
        | {"tokens": " ".join(f"t{int(10 ** rng.uniform(0, 9))}" for _ in range(30))}
        | {"sentiment_score": rng.random()}
        for i in range(20_000)
    ]
    return write_tables(tmp_path_factory.mktemp("long_tail"), report_snapshot=posts)


@pytest.fixture(params=["sample", "odd", "empty", "long_tail"])
def snapshot_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_top_terms(spark, snapshot_dir):
    exact_counts = {
        row["term"]: row["n"]
        for row in run_duckdb_query(snapshot_dir, terms_sql.TERM_FREQUENCIES)
    }
    tolerance = max(1, 0.0002 * sum(exact_counts.values()))
    rows = terms.approx_top_terms(spark, snapshot_dir).collect()
    estimates = dict(rows)
    assert len(rows) == len(estimates) == min(80, len(exact_counts))
    assert all(
        abs(estimate - exact_counts[term]) <= tolerance
        for term, estimate in estimates.items()
    )
    min_top_count = min(map(exact_counts.get, estimates), default=0)
    assert all(
        n <= min_top_count + 2 * tolerance
        for term, n in exact_counts.items()
        if term not in estimates
    )


def test_daily_distinct_counts(spark, snapshot_dir):
    exact_rows = sorted(
        tuple(row.values())
        for row in run_duckdb_query(snapshot_dir, terms_sql.EXACT_DAILY_DISTINCTS)
    )
    for approx_row, exact_row in zip(
        sorted(terms.approx_daily_distincts(spark, snapshot_dir).collect()),
        exact_rows,
        strict=True,
    ):
        assert approx_row[:2] == exact_row[:2]
        assert all(
            abs(estimate - n) <= (max(2, 0.05 * n) if n else 0)
            for estimate, n in zip(approx_row[2:], exact_row[2:])
        )


def test_confidence_quantiles(spark, snapshot_dir):
    scores_by_group = defaultdict(list)
    for row in read_table_rows(snapshot_dir, "report_snapshot"):
        created_at, label, score = (
            row["created_at"],
            row["sentiment_label"],
            row["sentiment_score"],
        )
        if None not in (created_at, label, score) and not math.isnan(score):
            scores_by_group[created_at.date(), label].append(score)
    rows = reports.approx_confidence_quantiles(spark, snapshot_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(scores)) for key, scores in scores_by_group.items()
    )
    for row in rows:
        scores = scores_by_group[row[:2]]
        for name, quantile in QUANTILES.items():
            assert row[name] in scores
            assert sum(score < row[name] for score in scores) <= (
                quantile + 0.01
            ) * len(scores)
            assert sum(score <= row[name] for score in scores) >= (
                quantile - 0.01
            ) * len(scores)


@pytest.mark.parametrize("folder", ["large_dir", "odd_dir", "empty_dir"])
def test_sampled_shares(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    label_counts = defaultdict(Counter)
    for row in run_duckdb_query(data_dir, analysis_sql.ARTICLE_SENTIMENT):
        label_counts[row["table_day"]][row["sentiment_label"]] += 1
    rows = analysis.sampled_sentiment_shares(spark, data_dir).collect()
    expected_sizes = [
        (day, counts.total(), min(1000, counts.total()))
        for day, counts in label_counts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected_sizes)
    for row in rows:
        exact_shares = [
            label_counts[row.table_day][label] / row.n_articles
            for label in ("Positive", "Negative")
        ]
        assert list(row[3:]) == pytest.approx(
            exact_shares, abs=0.07 if row.n_sampled < row.n_articles else 0
        )


def test_model_scores_only_sampled_rows(spark, sample_dir):
    model, scored_count = create_counting_model(spark)
    daily_shares = estimate_sentiment_shares(
        read_table(spark, sample_dir, "daily_articles"), model, size=3
    ).collect()
    assert 0 < scored_count.value <= 3 * len(daily_shares)


@pytest.mark.parametrize("size", [500, 1500])
def test_sample_depends_on_seed_but_not_row_order(spark, size):
    articles_df = spark.range(6000).selectExpr(
        f"DATE '{date(2026, 6, 1)}' AS table_day", "string(id) AS article_id"
    )

    def collect_sampled_ids(df, seed):
        return sorted(
            int(row.article_id) for row in sample_per_day(df, size, seed).collect()
        )

    sampled_ids = collect_sampled_ids(articles_df, 1)
    assert len(set(sampled_ids)) == len(sampled_ids) == size
    assert (
        collect_sampled_ids(articles_df.repartition(3), 1)
        == sampled_ids
        != collect_sampled_ids(articles_df, 2)
    )
    assert sum(article_id < 3000 for article_id in sampled_ids) == pytest.approx(
        size / 2, rel=0.15
    )
