"""Tests for CSV snapshots, versioned outputs, word files and scratch storage. All text is synthetic."""

import csv
import gzip
import random
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession

from boardmood import scratch
from boardmood.queries import common_sql, text_sql
from boardmood.schemas import REPORT_SNAPSHOT
from boardmood.sources.editions import OWN_VERSIONS_TO_RETAIN, Publication
from boardmood.sources.snapshot_csv import (
    ANALYZED_SNAPSHOT,
    publish_snapshot,
    read_csv,
    read_snapshot,
)
from boardmood.sources.word_files import load_dictionary, load_stop_words
from tests.odd_tables import DICTIONARY
from tests.support import (
    assert_same_rows,
    get_query_plan,
    session_settings,
    run_duckdb_query,
    read_table_rows,
)


def make_analyzed_row(text: str) -> dict:
    row = dict.fromkeys(ANALYZED_SNAPSHOT.names, text)
    return row | {
        "created_at": datetime(2026, 3, 8, 2, 30, 0, 5),
        "tokens": ["ab", "漲停"],
        "sentiment_score": 2 / 3,
    }


def generate_edge_case_rows() -> list[dict]:
    rng = random.Random(3)
    fragments = [
        '"',
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "a",
        "漲",
        "\N{ROCKET}",
        "\x00",
        "\x1b",
        "\x85",
    ]
    fragments += ["\ufdd0", "0", "1"]
    return [
        make_analyzed_row("".join(rng.choices(fragments, k=rng.randint(1, 6))))
        for _ in range(4000)
    ]


@pytest.mark.parametrize("byte_order_mark", [False, True])
def test_snapshot_round_trips_arbitrary_text(spark, tmp_path, byte_order_mark):
    rows = [*generate_edge_case_rows(), make_analyzed_row("漲\n" * 50_000)]
    publish_snapshot(
        spark.createDataFrame(rows, ANALYZED_SNAPSHOT), str(tmp_path), byte_order_mark
    )
    assert_same_rows(read_snapshot(spark, str(tmp_path)), rows)

    records = []
    for path in tmp_path.rglob("*.csv"):
        assert path.read_bytes().startswith(
            b"\xef\xbb\xbfarticle_id," if byte_order_mark else b"article_id,"
        )
        with path.open(encoding="utf-8-sig", newline="") as file:
            records += csv.DictReader(file)
    assert_same_rows(
        records, [{name: str(value) for name, value in row.items()} for row in rows]
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_reads_external_csv_with_either_timestamp_column_name(
    spark, tmp_path, line_end, quoting
):
    for row_id, (encoding, time_column) in enumerate(
        [("utf-8-sig", "date"), ("utf-8", "created_at")]
    ):
        with (tmp_path / f"{row_id}.csv").open(
            "w", encoding=encoding, newline=""
        ) as file:
            csv_rows = [
                [time_column, "row_id", "title", "author"],
                ["2026-06-02 12:00:00", row_id, ' a,"b"\n', ""],
            ]
            csv.writer(file, lineterminator=line_end, quoting=quoting).writerows(
                csv_rows
            )
    base_row = dict.fromkeys(REPORT_SNAPSHOT.names) | {
        "created_at": datetime(2026, 6, 2, 12),
        "title": ' a,"b"\n',
    }
    assert_same_rows(
        read_csv(spark, str(tmp_path), REPORT_SNAPSHOT),
        [base_row | {"row_id": 0}, base_row | {"row_id": 1}],
    )
    assert_same_rows(
        read_csv(spark, str(tmp_path / "0.csv"), REPORT_SNAPSHOT),
        [base_row | {"row_id": 0}],
    )


def test_reads_external_csv_unchanged_in_any_column_order(spark, tmp_path):
    values = {"title": "\ufdd00,\x00\ufdd01", "author": "ann"}
    for filename, columns in ("a [1] 5%+.csv", ["title", "author"]), (
        "b.csv",
        ["author", "other", "title"],
    ):
        with (tmp_path / filename).open("w", encoding="utf-8", newline="") as file:
            csv.writer(file).writerows([columns, map(values.get, columns)])
    assert_same_rows(
        read_csv(spark, str(tmp_path), REPORT_SNAPSHOT).select(*values), [values] * 2
    )


def test_detects_headers_without_full_scan_or_session_changes(spark, tmp_path):
    # The files are deliberately truncated at about half a megabyte so that a full scan of any of them fails.
    for i, header in enumerate([b"\n\nrow_id,title\n", b'"a, b",date\n'] * 20):
        (tmp_path / f"{i}.csv.gz").write_bytes(
            gzip.compress(header + b"1,some title\n" * 40_000, 0)[:-100]
        )
    original_conf = spark.conf.getAll
    df = read_csv(spark, str(tmp_path), REPORT_SNAPSHOT)
    assert (
        spark.conf.getAll == original_conf
        and SparkSession.getActiveSession().conf.getAll == original_conf
    )
    assert len(df.inputFiles()) == 40 and "Union" in get_query_plan(df)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        spark.read.text(str(tmp_path)).count()


def test_repeated_snapshots_prune_own_versions_and_report_those_of_earlier_runs(
    spark, tmp_path
):
    Publication(spark, str(tmp_path)).publish(spark.range(1))
    for _ in range(OWN_VERSIONS_TO_RETAIN + 2):
        publish_snapshot(
            spark.createDataFrame([make_analyzed_row("text")], ANALYZED_SNAPSHOT),
            str(tmp_path),
        )
    assert [
        version_dir[-1]
        for version_dir in Publication(spark, str(tmp_path)).superseded()
    ] == ["1", "4", "5"]


def test_missing_snapshot_reads_as_empty_with_full_schema(spark, tmp_path):
    for location in tmp_path, tmp_path / "missing":
        assert read_snapshot(spark, str(location)).collect() == []
        assert (
            read_snapshot(spark, str(location)).schema.simpleString()
            == ANALYZED_SNAPSHOT.simpleString()
        )


def test_snapshot_is_replaced_atomically(spark, tmp_path):
    def publish(text, condition="true"):
        publish_snapshot(
            spark.createDataFrame([make_analyzed_row(text)], ANALYZED_SNAPSHOT).filter(
                condition
            ),
            str(tmp_path),
        )

    publish("first")
    with pytest.raises(Exception, match="made to fail"):
        publish("second", "raise_error('made to fail') IS NULL")
    assert_same_rows(read_snapshot(spark, str(tmp_path)), [make_analyzed_row("first")])
    publish("third")
    assert_same_rows(read_snapshot(spark, str(tmp_path)), [make_analyzed_row("third")])


def test_publisher_removes_only_its_own_old_versions(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    Publication(spark, str(tmp_path)).publish(spark.range(1))
    existing_paths = set(tmp_path.iterdir())
    publication = Publication(spark, str(tmp_path))
    for num_rows in range(OWN_VERSIONS_TO_RETAIN + 2):
        publication.publish(spark.range(num_rows))
    assert existing_paths < set(tmp_path.iterdir())
    assert len(set(tmp_path.iterdir()) - existing_paths) == OWN_VERSIONS_TO_RETAIN
    assert publication.read(spark.range(0).schema).count() == OWN_VERSIONS_TO_RETAIN + 1


def test_word_lists_load_from_text_files(spark, odd_dir, tmp_path):
    dictionary_path = tmp_path / "dictionary.txt"
    stop_words_path = tmp_path / "stop.txt"
    dictionary_path.write_bytes("\n".join(DICTIONARY).encode("utf-8-sig"))
    stop_words_path.write_bytes(
        "\n".join(
            row["line_text"] for row in read_table_rows(odd_dir, "stopword_lines")
        ).encode()
    )
    assert_same_rows(
        load_dictionary(spark, str(dictionary_path)),
        run_duckdb_query(odd_dir, text_sql.DICTIONARY),
    )
    assert_same_rows(
        load_stop_words(spark, str(stop_words_path)),
        run_duckdb_query(odd_dir, common_sql.STOP_WORDS),
    )
    assert load_stop_words(spark, str(tmp_path / "missing.txt")).collect() == []


def test_dictionary_keeps_last_duplicate_across_file_splits(spark, tmp_path):
    (tmp_path / "words.txt").write_text(
        "".join(f"word {freq}\n\n\n" for freq in range(2000))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert_same_rows(
            load_dictionary(spark, str(tmp_path / "words.txt")),
            [{"word": "word", "freq": 1999}],
        )


def test_scratch_path_is_under_checkpoint_dir(spark, tmp_path):
    def make_fake_session(master, checkpoint_dir):
        context = SimpleNamespace(
            applicationId=f"{master} {checkpoint_dir}",
            master=master,
            getCheckpointDir=lambda: None,
        )
        conf = {"spark.checkpoint.dir": checkpoint_dir}
        return SimpleNamespace(
            sparkContext=context, conf=conf, _jvm=spark._jvm, _jsc=spark._jsc
        )

    scratch_path = scratch.new_scratch_path(
        make_fake_session("yarn", str(tmp_path)), "rows"
    )
    assert Path(scratch_path.removeprefix("file:")).parents[1] == tmp_path
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(make_fake_session("yarn", None), "rows")
