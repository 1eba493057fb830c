"""Tests for the reader comment scoring job. All pages and comments are synthetic."""

import pytest

from boardmood.operators import lexicons
from boardmood.operators.learning import TOKEN_WEIGHTS, TokenWeightModel
from boardmood.operators.segmentation import Dictionary
from boardmood.operators.sentiment import build_cue_model
from boardmood.plans.comments import read_comments, score_comments
from boardmood.queries import crawl, inputs, pages_sql
from boardmood.queries.inputs import DOMAINS
from boardmood.schemas import COMMENT_KEY
from boardmood.sources import editions
from boardmood.sources.tables import read_table
from tests.odd_tables import SITE
from tests.support import (
    assert_same_rows,
    create_counting_model,
    run_duckdb_query,
    stop_at,
)

COMMENTED_ARTICLE_FILTER = f"url = '{SITE}/A/discussed.html'"


@pytest.fixture
def article_pages(spark, odd_dir):
    return read_table(spark, odd_dir, "article_pages")


def test_retry_after_failure_writes_each_comment_once_with_its_label(
    spark, odd_dir, article_pages, tmp_path
):
    model = build_cue_model(read_table(spark, odd_dir, "sentiment_cues"), COMMENT_KEY)
    with stop_at(editions, "write_marker"):
        score_comments(article_pages, DOMAINS, model, str(tmp_path))
    assert read_comments(spark, str(tmp_path)).isEmpty()
    reactions_df = score_comments(article_pages, DOMAINS, model, str(tmp_path))

    comments_df = read_comments(spark, str(tmp_path))
    assert_same_rows(
        comments_df.select(*comments_df.columns[:4]),
        run_duckdb_query(odd_dir, pages_sql.READER_COMMENTS),
    )
    labels = [
        row.sentiment_label
        for row in sorted(comments_df.filter(COMMENTED_ARTICLE_FILTER).collect())
    ]
    assert labels == [
        "Positive",
        "Positive",
        "NEUTRAL",
        "ERROR",
        "NEUTRAL",
        "Positive",
        "NEUTRAL",
        "Negative",
    ]
    assert reactions_df.filter(COMMENTED_ARTICLE_FILTER).first()[1:] == (
        "Negative",
        8,
        5,
        3,
        1,
        0.25,
    )


def test_model_scores_each_text_once(spark, article_pages, tmp_path):
    model, scored_count = create_counting_model(spark)
    reactions = score_comments(article_pages, DOMAINS, model, str(tmp_path)).collect()
    assert scored_count.value == sum(
        row.n_positive + (row.article_label == "Positive") for row in reactions
    )


def test_join_based_models_score_each_comment_separately(spark, odd_dir, monkeypatch):
    dictionary = Dictionary(inputs.dictionary(spark, odd_dir).entries, COMMENT_KEY)
    model = TokenWeightModel(
        spark.createDataFrame([("多頭", -(10**6))], TOKEN_WEIGHTS), dictionary
    )
    assert (
        crawl.reader_comment_sentiment(spark, odd_dir, model=model)
        .filter(COMMENTED_ARTICLE_FILTER)
        .first()
        .n_negative
        == 2
    )
    monkeypatch.setattr(lexicons, "MAX_BROADCAST_WORDS", 0)
    assert_same_rows(
        crawl.reader_comment_sentiment(spark, odd_dir),
        run_duckdb_query(odd_dir, pages_sql.READER_REACTIONS),
    )
