"""End-to-end tests of every CLI command on the small test tables."""

import codecs
import shutil
from datetime import date
from pathlib import Path

import pytest

from boardmood import cli
from boardmood.queries import pages_sql, reports_sql, terms_sql
from boardmood.queries.inputs import CRAWL_CONFIG
from boardmood.schemas import INPUT_TABLES
from boardmood.scratch import new_scratch_table_name
from boardmood.sources.editions import Publication
from boardmood.sources.snapshot_csv import read_snapshot
from boardmood.sources.store import open_store
from boardmood.sources.tables import get_table_path
from boardmood.streaming.pages import PageItems
from tests import brute_force as plain
from tests.odd_tables import STORED_ROWS
from tests.support import assert_same_rows, session_settings, run_duckdb_query


@pytest.fixture
def places(spark, odd_dir, tmp_path):
    """Copy the input tables into directories, as streaming requires, and return their paths and fresh output names."""
    table_paths = {
        name: get_table_path(str(tmp_path / "data"), name) for name in INPUT_TABLES
    }
    for name, table_dir in table_paths.items():
        Path(table_dir).mkdir(parents=True)
        shutil.copy(get_table_path(odd_dir, name), table_dir)
    table_names = {
        name: new_scratch_table_name(spark, name) for name in ("store", "table")
    }
    return table_paths | table_names | {"data": tmp_path / "data", "out": tmp_path}


@pytest.fixture
def run(places):
    return lambda command: cli.main(command.format(**places).split())


CRAWL_OPTIONS = "--archive {data} --domains forum.example"
MODEL_OPTIONS = "--dictionary {dictionary_lines} --model cues:{sentiment_cues}"


def read_published_output(spark, location, subdir=""):
    return spark.read.parquet(f"{Publication(spark, str(location)).current()}/{subdir}")


def test_batch_commands_run_in_sequence(spark, run, places, tmp_path):
    run(
        "load-items --feed {scraped_items} --store {store} --quarantine {out}/bad_items"
    )
    run("repair --quarantine {out}/bad_items --output {out}/repaired")
    run("load-items --feed {out}/repaired --store {store} --quarantine {out}/bad_items")
    run("frontier --run-day 2026-06-03 --output {out}/frontier " + CRAWL_OPTIONS)
    ingest_options = CRAWL_OPTIONS + " --store {store} --quarantine {out}/bad_pages"
    run("ingest-pages --run-day 2026-06-03 " + ingest_options)
    run("backfill --first-day 2026-05-29 --last-day 2026-05-29 " + ingest_options)
    store = open_store(spark, places["store"])
    assert {date(2025, 12, 31), date(2026, 5, 29)} < set(store.days())
    run("expire --run-day 2026-06-03 --store {store} --sweep")
    assert store.days()[0] == date(2026, 5, 29)

    snapshot_options = "--snapshot {out}/snapshot --byte-order-mark "
    run(
        "analyze --run-day 2026-06-03 --store {store} --segmenter probable "
        + snapshot_options
        + MODEL_OPTIONS
    )
    assert (
        next((tmp_path / "snapshot").rglob("*.csv"))
        .read_bytes()
        .startswith(codecs.BOM_UTF8)
    )
    run("compact --store {store}")
    run(
        "learn-words --store {store} --dictionary {dictionary_lines} --output {out}/words"
    )
    analysis_options = (
        "--store {store} --table {table} --segmenter learned:{out}/words "
        + MODEL_OPTIONS
    )
    run("analyze-new --run-day 2026-06-03 " + analysis_options)
    run("leftovers --output {out}/snapshot --table {store}")
    run(
        "report --snapshot {out}/snapshot --report-time 2026-06-03 --stop-words {stopword_lines} --output {out}/panels"
    )
    expected_count = store.read().filter("table_day <= '2026-06-03'").count()
    assert (
        read_published_output(spark, tmp_path / "panels", "kpi").first().n_total
        == expected_count
    )
    assert spark.table(places["table"]).count() == expected_count
    run(
        "report --snapshot table:{table} --report-time 2026-06-03 --stop-words {stopword_lines} --output {out}/direct"
    )
    for panel in "kpi", "trend":
        assert_same_rows(
            read_published_output(spark, tmp_path / "direct", panel),
            read_published_output(spark, tmp_path / "panels", panel),
        )
    assert not read_published_output(spark, tmp_path / "frontier").isEmpty()

    with session_settings(spark, {cli.CLEANING_CONF_PREFIX + "kept": "0-9"}):
        run("reanalyze " + analysis_options)
    assert spark.table(places["table"]).filter("clean_content RLIKE '[a-z]'").isEmpty()


def test_comment_and_history_commands(spark, run, places, odd_dir, tmp_path):
    run("score-comments --output {out}/comments " + f"{CRAWL_OPTIONS} {MODEL_OPTIONS}")
    reactions_df = read_published_output(spark, tmp_path / "comments", "reactions")
    assert_same_rows(
        reactions_df, run_duckdb_query(odd_dir, pages_sql.READER_REACTIONS)
    )
    run("record-history --feed {scraped_items} --store {store} --history {table}")
    run("earlier-states --history {table} --seq 2 --output {out}/states")
    assert [
        row[1:] for row in read_published_output(spark, tmp_path / "states").collect()
    ] == [("new", "title 2", "2")]


def test_check_layout_reports_unmatched_selector(spark, run, tmp_path):
    with session_settings(
        spark, {cli.LAYOUT_CONF_PREFIX + "entry_date": "time.posted"}
    ):
        run("check-layout --archive {data} --output {out}/layout")
    assert read_published_output(spark, tmp_path / "layout").filter(
        "n_elements = 0"
    ).select("field").collect() == [("entry_date",)]


def test_daily_run_with_trained_model(spark, run, tmp_path):
    common_options = "--dictionary {dictionary_lines} --store {store} "
    run(
        "train --labels {article_labels} --held-out-from 2026-06-02 --output {out}/model "
        + common_options
    )
    report_options = "--stop-words {out}/missing.txt --output {out} "
    run(
        "daily-run --run-day 2026-06-03 --model learned:{out}/model "
        + report_options
        + common_options
        + CRAWL_OPTIONS
    )
    assert {
        row.sentiment_label
        for row in read_snapshot(spark, str(tmp_path / "snapshot")).collect()
    } == {"NEUTRAL"}


def test_streaming_commands(spark, run, places, odd_dir, tmp_path):
    run(
        "stream-items --feed {scraped_items} --store {store} --quarantine {out}/bad --progress {out}/1"
    )
    run(
        "stream-pages --run-day 2026-06-03 --output {out}/items --progress {out}/2 "
        + CRAWL_OPTIONS
    )
    run(
        "stream-analysis --feed {daily_articles} --table {table} --progress {out}/3 "
        + MODEL_OPTIONS
    )
    run(
        "stream-dashboard --feed {report_snapshot} --filters {report_filters} --stop-words {stopword_lines} "
        "--report-time 2026-06-03 --output {out} --progress {out}/4"
    )
    run(
        "stream-monitor --feed {scraped_items} --store {store} --quarantine {out}/bad --filters {report_filters} "
        "--report-time 2026-06-03 --output {out}/monitor --progress {out}/5 "
        + MODEL_OPTIONS
    )
    assert not read_published_output(spark, tmp_path / "monitor").isEmpty()
    archive = plain.Archive(odd_dir)
    assert open_store(spark, places["store"]).days()
    assert_same_rows(
        PageItems(spark, str(tmp_path / "items"), CRAWL_CONFIG).read(),
        archive.items(archive.saved["listing"]),
    )
    assert spark.table(places["table"]).count() == len(STORED_ROWS)
    sql_by_output = {
        "trend": reports_sql.DAILY_TREND,
        "kpis": reports_sql.KPIS_PER_FILTER,
        "terms": terms_sql.TOP_TERMS,
    }
    for name, sql in sql_by_output.items():
        assert_same_rows(
            read_published_output(spark, tmp_path / name),
            run_duckdb_query(odd_dir, sql),
        )


def test_query_command_runs_named_query(spark, run, odd_dir, tmp_path):
    run("query --name reports.sentiment_shares --data-dir {data} --output {out}/shares")
    assert_same_rows(
        read_published_output(spark, tmp_path / "shares"),
        run_duckdb_query(odd_dir, reports_sql.LABEL_SHARES),
    )


def test_error_message_names_missing_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["expire", "--store", "articles"])
    assert "--run-day" in capsys.readouterr().err
