"""Tests for both article store types: upserts, affected partitions, interrupted writes, and retention."""

import random
from datetime import date
from pathlib import Path

import pytest
from boardmood.plans.ingest import load_items, repair_quarantine
from boardmood.queries import inputs
from boardmood.schemas import ARTICLES, ITEM_FEED
from boardmood.sources.tables import read_table
from tests.odd_tables import DAY, STORED_ROWS
from tests.support import (
    assert_same_rows,
    get_query_plan,
    get_table_location,
)


@pytest.fixture
def table_store(spark, odd_dir):
    return inputs.create_store_copy(spark, odd_dir)


@pytest.fixture
def quarantine(tmp_path):
    return str(tmp_path / "quarantine")


def test_reports_orphaned_directory_from_interrupted_write(table_store):
    orphaned_dir = (
        get_table_location(table_store.table) / f"table_day={DAY}/revision=1/write_id=1"
    )
    orphaned_dir.mkdir(parents=True)
    assert table_store.table.unlisted_folders() == [f"file:{orphaned_dir}"]


def test_failed_overwrite_preserves_existing_rows(table_store):
    table = table_store.table
    with pytest.raises(Exception, match="made to fail"):
        failing_df = table.read([DAY]).filter(
            "assert_true(article_id <> 'nulls', 'made to fail') IS NULL"
        )
        table.write(failing_df, replace=[DAY])
    assert_same_rows(table_store.read(), STORED_ROWS)


def test_read_by_day_prunes_partitions(table_store):
    filtered_df = table_store.read([DAY, date(2026, 5, 30)])
    assert "PartitionFilters: [table_day" in get_query_plan(filtered_df)
    assert_same_rows(
        filtered_df, [row for row in STORED_ROWS if row["table_day"] == DAY]
    )
