"""Tests for the side effects, query plans and failure recovery of the analysis, report and daily jobs."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter

from boardmood.functions.text import WORD_CHARACTERS, Cleaning
from boardmood.operators.reports import DETAIL_COLUMNS, Request
from boardmood.operators.sentiment import JoinedCueModel, PythonModel
from boardmood.operators.upserts import patch_rows
from boardmood.plans import daily
from boardmood.plans.analysis import (
    Analyzer,
    analyze_window,
    get_analyzed_table,
    apply_cleaning_rules,
    analyze_window_incrementally,
)
from boardmood.plans.dashboard import build_dashboard, load_report_input, read_panel
from boardmood.plans.ingest import load_items
from boardmood.queries import analysis, analysis_sql, inputs, terms_sql
from boardmood.queries.inputs import DOMAINS, REPORT_TIME, RUN_DAY
from boardmood.schemas import ARTICLE_KEY, ITEM_FEED
from boardmood.scratch import new_scratch_table_name
from boardmood.sources.day_table import DayPartitionedTable
from boardmood.sources.snapshot_csv import read_snapshot, write_csv
from boardmood.sources.store import open_store
from boardmood.sources.tables import read_table, get_table_path
from tests.odd_tables import item, stored, write_tables
from tests.support import (
    assert_same_rows,
    create_counting_model,
    list_data_files,
    get_query_plan,
    rows_of,
    session_settings,
    run_duckdb_query,
    stop_at,
    written_plans,
)


def test_analysis_overwrites_snapshot_only_on_nonempty_successful_run(
    spark, odd_dir, tmp_path
):
    store = inputs.create_store_copy(spark, odd_dir)
    analyzer = inputs.load_analyzer(spark, odd_dir)
    snapshot_path = str(tmp_path)
    expected = run_duckdb_query(odd_dir, analysis_sql.RELOADED_SNAPSHOT)
    for _ in range(2):
        report = analyze_window(store, RUN_DAY, analyzer, snapshot_path)
        assert_same_rows(read_snapshot(spark, snapshot_path), expected)
    assert report.n_articles == len(expected)
    assert [list(row.asDict()) for row in report.preview] == [
        ["title", "sentiment_label", "sentiment_score"]
    ] * 5

    def failing_loader():
        raise OSError("no such model")

    assert (
        analyze_window(store, date(2030, 1, 1), analyzer, snapshot_path).n_articles == 0
    )
    with pytest.raises(Exception, match="no such model"):
        analyze_window(
            store,
            RUN_DAY,
            Analyzer(analyzer.dictionary, PythonModel(failing_loader)),
            snapshot_path,
        )
    assert_same_rows(read_snapshot(spark, snapshot_path), expected)


def test_analysis_counts_articles_without_extra_scan(spark, tmp_path, monkeypatch):
    articles = [
        stored(None),
        stored("twice"),
        stored("twice"),
        stored("blank", content=None),
    ]
    data_dir = write_tables(tmp_path, daily_articles=articles)
    snapshot_path = str(tmp_path / "snapshot")
    store = inputs.create_store_copy(spark, data_dir)
    analyzer = inputs.load_analyzer(spark, data_dir)
    monkeypatch.setattr(
        type(spark.range(0)),
        "count",
        lambda _: pytest.fail("rows were read to be counted"),
    )
    assert analyze_window(store, RUN_DAY, analyzer, snapshot_path).n_articles == 4
    assert (
        analyze_window(store, date(2030, 1, 1), analyzer, snapshot_path).n_articles == 0
    )
    assert (
        analyze_window(
            inputs.create_empty_store(spark), RUN_DAY, analyzer, snapshot_path
        ).n_articles
        == 0
    )


def test_incremental_analysis_scores_each_article_once(spark, odd_dir, tmp_path):
    model, scored_count = create_counting_model(spark)
    store = inputs.create_store_copy(spark, odd_dir)
    analyzer = Analyzer(inputs.dictionary(spark, odd_dir), model)
    table = get_analyzed_table(spark, new_scratch_table_name(spark, "analyzed"))
    initial_count = analyze_window_incrementally(
        store, RUN_DAY, analyzer, table
    ).count()
    scored_count.value = 0

    items = [
        item(1, "stored", title=None),
        item(2, "new"),
        item(3, "too old", date_text="2026-05-27 00:00:00"),
    ]
    load_items(spark.createDataFrame(items, ITEM_FEED), store, str(tmp_path))
    with stop_at(DayPartitionedTable, "_drop"):
        analyze_window_incrementally(store, RUN_DAY, analyzer, table)
    assert analyze_window_incrementally(store, RUN_DAY, analyzer, table).count() == 0
    assert scored_count.value == 1
    assert table.read().count() == initial_count + 1
    assert table.read().filter("article_id = 'stored'").select(
        "title", "tokens"
    ).collect() == [(None, ["多頭"])]


def test_incremental_analysis_reprocesses_body_replaced_by_late_arriving_item(
    spark, odd_dir, tmp_path
):
    store = inputs.create_empty_store(spark)
    analyzer = inputs.load_analyzer(spark, odd_dir)
    table = get_analyzed_table(spark, new_scratch_table_name(spark, "analyzed"))
    for items in [item(5, "a", content="later body"), item(6, "b")], [
        item(1, "a", content="first text")
    ]:
        load_items(spark.createDataFrame(items, ITEM_FEED), store, str(tmp_path))
        assert analyze_window_incrementally(
            store, RUN_DAY, analyzer, table
        ).count() == len(items)
    assert table.read().filter("article_id = 'a'").first().tokens == ["first", "text"]
    assert_same_rows(table.read().drop("first_seq"), analyzer(store.read()))


def test_incremental_analysis_writes_analyzed_rows_without_shuffle(
    spark, odd_dir, monkeypatch
):
    plans = []
    original_insert_into = DataFrameWriter.insertInto

    def record_plan_and_insert(writer, table_name):
        plans.append(get_query_plan(writer._df))
        original_insert_into(writer, table_name)

    monkeypatch.setattr(DataFrameWriter, "insertInto", record_plan_and_insert)
    analysis.analyze_new_articles_only(spark, odd_dir)
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange.*\n(Input.*)", "\n".join(plans), re.MULTILINE
    )
    assert exchange_inputs and "tokens#" not in "".join(exchange_inputs)


def test_incremental_analysis_matches_sql_with_auto_broadcast_disabled(spark, odd_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows = rows_of(analysis.analyze_new_articles_only(spark, odd_dir))
    assert_same_rows(
        rows, run_duckdb_query(odd_dir, analysis_sql.ANALYZED_WINDOW_AFTER_LOAD)
    )


def test_unpatched_rows_are_not_shuffled(spark):
    target_df = spark.range(200, numPartitions=1).selectExpr(
        "DATE '2026-06-01' table_day", "string(id) article_id", "id n"
    )
    patches_df = target_df.filter("n < 5").selectExpr(
        "table_day", "article_id", "-1L AS n", "true AS is_changed"
    )
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, large_table_conf):
        patched_rows = (
            patch_rows(target_df, patches_df, {"is_changed": ["n"]})
            .selectExpr("n", "spark_partition_id()")
            .collect()
        )
    assert sorted(n for n, _ in patched_rows) == [-1] * 5 + list(range(5, 200))
    assert len({partition for n, partition in patched_rows if n > 0}) == 1


def test_apply_cleaning_rules_rescores_only_changed_inputs_and_is_idempotent(
    spark, tmp_path
):
    # Synthetic bodies that the new rules change at the start, change past the model's input limit, empty or leave as is.
    bodies = ["3.5%", "x" * 300 + " 3.5%", "a.(note) gone", "(note) all of it", "same"]
    data_dir = write_tables(
        tmp_path,
        daily_articles=[stored(str(n), content=body) for n, body in enumerate(bodies)],
    )
    (model, scored_count), dictionary = create_counting_model(spark), inputs.dictionary(
        spark, data_dir
    )
    store = inputs.create_store_copy(spark, data_dir)
    table = get_analyzed_table(spark, new_scratch_table_name(spark, "analyzed"))
    analyze_window_incrementally(store, RUN_DAY, Analyzer(dictionary, model), table)
    scored_count.value, updated_analyzer = 0, Analyzer(
        dictionary, model, cleaning=Cleaning(("(note)",), WORD_CHARACTERS + ".%")
    )
    with stop_at(DayPartitionedTable, "_drop"):
        apply_cleaning_rules(store, updated_analyzer, table)
    assert (
        apply_cleaning_rules(store, updated_analyzer, table).isEmpty()
        and scored_count.value == 2
    )
    assert_same_rows(table.read().drop("first_seq"), updated_analyzer(store.read()))


@pytest.mark.parametrize("joined", [False, True])
def test_changed_texts_are_tokenized_and_scored_in_one_scan(spark, tmp_path, joined):
    # Synthetic bodies that the new rules change at the start, change past the model's input limit, empty or leave as is.
    bodies = [
        "3.5%",
        "3.5 " * 100 + "(note) gone",
        "x" * 300 + " 3.5%",
        "(note) all of it",
        "same",
        None,
    ]
    articles = [stored(str(n), content=body) for n, body in enumerate(bodies)] + [
        stored(None),
        *[stored("twice")] * 2,
    ]
    data_dir = write_tables(tmp_path, daily_articles=articles)
    cues_df = spark.sql("SELECT '3.5' word, 'negative' effect")
    model = (
        JoinedCueModel(cues_df, ARTICLE_KEY)
        if joined
        else create_counting_model(spark)[0]
    )
    store = inputs.create_store_copy(spark, data_dir)
    dictionary = inputs.dictionary(spark, data_dir)
    table = get_analyzed_table(spark, new_scratch_table_name(spark, "analyzed"))
    table.write(Analyzer(dictionary, model)(store.read_versions()))
    updated_analyzer = Analyzer(
        dictionary, model, cleaning=Cleaning(("(note)",), WORD_CHARACTERS + ".%")
    )
    with written_plans() as plans:
        apply_cleaning_rules(store, updated_analyzer, table)
    arrow_eval_counts = [
        plan.count("ArrowEvalPython") for target, plan in plans if target != table.name
    ]
    assert arrow_eval_counts == ([1, 0] if joined else [1])
    assert_same_rows(table.read().drop("first_seq"), updated_analyzer(store.read()))


def test_report_prunes_partitions_with_no_articles_in_range(spark, tmp_path):
    created_at_by_day = {
        20: datetime(2026, 6, 2),
        21: datetime(2026, 6, 1, 23, 59, 59),
        22: None,
        30: datetime(2027, 1, 1),
    }
    articles = [
        stored(str(day), date(2026, 5, day), created_at=created_at)
        for day, created_at in created_at_by_day.items()
    ]
    table = inputs.create_analyzed_copy(
        spark, write_tables(tmp_path, daily_articles=articles)
    )
    for file in list_data_files(table):
        if {"table_day=2026-05-21", "table_day=2026-05-22"} & set(file.parts):
            file.write_bytes(
                b"deliberately corrupted for the test, so that reading it would fail"
            )
    rows = load_report_input(
        spark, f"table:{table.name}", Request(REPORT_TIME, range_days=1)
    ).collect()
    assert sorted(row.article_id for row in rows) == ["20", "30"]


def test_dashboard_is_identical_for_csv_and_parquet_input(spark, odd_dir, tmp_path):
    snapshot_df = read_table(spark, odd_dir, "report_snapshot")
    write_csv(snapshot_df, str(tmp_path / "csv"))
    # CSV cannot distinguish an empty string from null.
    snapshot_df.replace("", None).write.parquet(str(tmp_path / "table.parquet"))
    request = Request(datetime(2026, 6, 3, 12), 1, "ÉVORQ|新聞")
    stop_words_path = get_table_path(odd_dir, "stopword_lines")
    parquet_panels, csv_panels = (
        build_dashboard(
            spark, snapshot_path, request, stop_words_path, str(tmp_path / "panels")
        )
        for snapshot_path in (str(tmp_path / "table.parquet"), str(tmp_path / "csv"))
    )
    assert list(csv_panels) == ["kpi", "trend", "share", "term", "detail"]
    assert csv_panels["detail"].columns == ["row_id", *DETAIL_COLUMNS]
    for name, panel in parquet_panels.items():
        assert not panel.isEmpty()
        assert_same_rows(read_panel(spark, str(tmp_path / "panels"), name), panel)


def test_dashboard_handles_missing_snapshot_and_stop_words(spark, odd_dir, tmp_path):
    missing_path = str(tmp_path / "missing")
    output_dir = str(tmp_path / "panels")
    panels = build_dashboard(
        spark, missing_path, Request(REPORT_TIME), missing_path, output_dir
    )
    assert panels.pop("kpi").collect() == [(0, 0, 0, 0.0, 0.0, "0.0%", "-0.0%")]
    assert all(panel.isEmpty() for panel in panels.values())
    panels = build_dashboard(
        spark,
        get_table_path(odd_dir, "report_snapshot"),
        Request(REPORT_TIME),
        missing_path,
        output_dir,
    )
    assert "可以" in {
        word for row in panels["term"].collect() for word in row.term.split()
    }


def test_dashboard_counts_bigrams_once_without_materializing_or_sampling(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        type(spark.range(0)),
        "sample",
        lambda *args, **kwargs: pytest.fail("rows were sampled"),
    )
    snapshot_path = get_table_path(odd_dir, "report_snapshot")
    stop_words_path = get_table_path(odd_dir, "stopword_lines")
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), written_plans() as plans:
        panels = build_dashboard(
            spark, snapshot_path, Request(REPORT_TIME), stop_words_path, str(tmp_path)
        )
    assert [target.rpartition("/")[2] for target, plan in plans if "next#" in plan] == [
        "term"
    ]
    expected = run_duckdb_query(odd_dir, terms_sql.WORD_CLOUD)
    assert_same_rows(panels["term"].select(*expected[0]), expected)


def test_daily_run_interrupted_at_every_stage_matches_uninterrupted_run(
    spark, odd_dir, tmp_path
):
    def create_locations(name):
        output_paths = (
            str(tmp_path / name / subdir)
            for subdir in ("quarantine", "snapshot", "panels", "progress")
        )
        store_name = inputs.create_store_copy(spark, odd_dir).table.name
        return daily.Locations(
            odd_dir,
            get_table_path(odd_dir, "stopword_lines"),
            store_name,
            *output_paths,
        )

    def run_pipeline(locations):
        return daily.run_day(
            spark, RUN_DAY, DOMAINS, inputs.load_analyzer(spark, odd_dir), locations
        )

    def read_outputs(locations):
        panels = [
            read_panel(spark, locations.panels, name)
            for name in ("kpi", "trend", "share", "term")
        ]
        stored_df = open_store(spark, locations.store).read()
        quarantined_df = spark.read.parquet(locations.quarantine)
        return [
            stored_df,
            quarantined_df,
            read_snapshot(spark, locations.snapshot),
            *panels,
        ]

    baseline = create_locations("smooth")
    interrupted = create_locations("troubled")
    assert run_pipeline(baseline) == ["ingest", "analyze", "report", "expire"]
    for stage in "ingest_crawl", "analyze_window", "build_dashboard", "expire_day":
        with stop_at(daily, stage, after=True):
            run_pipeline(interrupted)
    assert run_pipeline(interrupted) == ["expire"]
    assert run_pipeline(interrupted) == []
    for actual, expected in zip(
        read_outputs(interrupted), map(rows_of, read_outputs(baseline))
    ):
        assert expected
        assert_same_rows(actual, expected)
    assert date(2026, 5, 27) not in open_store(spark, baseline.store).days()
    assert read_panel(spark, baseline.panels, "detail").count() == 20
