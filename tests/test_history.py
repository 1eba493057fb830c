"""Tests for revision history with incremental loads, failures and data skew. All items are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, median

from boardmood.operators import revisions
from boardmood.queries import store, store_sql
from boardmood.scratch import new_scratch_table_name
from boardmood.sources.day_table import DayPartitionedTable
from boardmood.sources.history import ArticleHistory
from boardmood.sources.tables import read_table
from tests.odd_tables import DAY, ITEMS, STORED_ROWS, item, stored, write_tables
from tests.support import (
    assert_same_rows,
    list_data_files,
    session_settings,
    run_duckdb_query,
    stop_at,
)

STATE_COLUMNS = "table_day, article_id, title, push_count"


@pytest.fixture
def history(spark):
    return ArticleHistory(spark, new_scratch_table_name(spark, "history"))


def test_incremental_loads_append_and_replay_is_idempotent(spark, sample_dir, history):
    items_df = read_table(spark, sample_dir, "scraped_items")
    articles_df = read_table(spark, sample_dir, "daily_articles")
    is_first_batch = col("seq") < items_df.select(median("seq")).first()[0]
    history.record(items_df.filter(is_first_batch), articles_df)
    files_after_first_load = list_data_files(history.table)
    history.record(items_df.filter(~is_first_batch), articles_df)
    files_after_second_load = list_data_files(history.table)
    history.record(items_df, articles_df)
    assert (
        files_after_first_load
        < files_after_second_load
        == list_data_files(history.table)
    )
    assert_same_rows(
        history.read(), run_duckdb_query(sample_dir, store_sql.REVISION_HISTORY)
    )


def test_retry_completes_partial_load_and_point_in_time_reads_match(
    spark, odd_dir, history, tmp_path
):
    input_dfs = read_table(spark, odd_dir, "scraped_items"), read_table(
        spark, odd_dir, "daily_articles"
    )
    with stop_at(DayPartitionedTable, "write", after=True):
        history.record(*input_dfs)
    history.table.drop_days([DAY])
    history.record(*input_dfs)
    assert_same_rows(
        history.read(), run_duckdb_query(odd_dir, store_sql.REVISION_HISTORY)
    )
    for seq in 0, 2, 6, 99:
        applied_items = [row for row in ITEMS if row["seq"] <= seq]
        as_of_dir = write_tables(
            tmp_path, daily_articles=STORED_ROWS, scraped_items=applied_items
        )
        expected = run_duckdb_query(
            as_of_dir, f"SELECT {STATE_COLUMNS} FROM ({store_sql.STORE_AFTER_LOAD})"
        )
        assert_same_rows(history.states_at(seq), expected)


def test_skewed_article_revisions_are_numbered_across_partitions(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    materialized_dfs = []
    original_materialize = revisions.materialize
    states = [
        {"title": rng.choice(["stored"] * 4 + ["", None]), "push_count": "1"}
        for _ in range(4000)
    ]
    items = [
        item(i**3, "pinned" if i % 10 else "other", **state)
        for i, state in enumerate(states, -9)
    ]
    data_dir = write_tables(
        tmp_path,
        daily_articles=[stored("pinned")],
        scraped_items=items + items[1:2] * 2000,
    )
    monkeypatch.setattr(
        revisions,
        "materialize",
        lambda *args: materialized_dfs.append(original_materialize(*args))
        or materialized_dfs[0],
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        history_df = store.article_revision_history(spark, data_dir)
    assert_same_rows(history_df, run_duckdb_query(data_dir, store_sql.REVISION_HISTORY))
    assert (
        max(
            row["count"]
            for row in materialized_dfs[0].groupBy("range").count().collect()
        )
        < materialized_dfs[0].count() / 4
    )
