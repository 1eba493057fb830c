"""Test helpers for comparing results, inspecting query plans and data files, and injecting job failures."""

import contextlib
import io
import itertools
import math
from pathlib import Path
from urllib.parse import urlsplit

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, DataFrameWriter

from boardmood.operators.sentiment import PythonModel
from boardmood.schemas import INPUT_TABLES
from boardmood.sources.day_table import DayPartitionedTable
from boardmood.sources.tables import get_table_path


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(get_table_path(data_dir, name)).to_pylist()


def run_duckdb_query(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(get_table_path(data_dir, name)).create_view(name)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def rows_of(frame: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in frame.collect()]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns match in order and rows match in any order. Doubles are compared with a tolerance."""

    def sort_rows(rows):
        rows = rows_of(rows) if isinstance(rows, DataFrame) else rows
        return sorted(
            rows,
            key=lambda row: [
                f"{v:.6g}" if isinstance(v, float) else repr(v) for v in row.values()
            ],
        )

    def values_equal(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return (
                math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
                or math.isnan(left)
                and math.isnan(right)
            )
        return left == right and type(left) is type(right)

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row), (
            list(actual_row),
            list(expected_row),
        )
        assert all(map(values_equal, actual_row.values(), expected_row.values())), (
            actual_row,
            expected_row,
        )
    assert len(actual) == len(expected), (len(actual), len(expected))


def evaluate_column_function(
    spark, function, values: list, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {data_type}")
    return [
        result for _, result in sorted(df.select("place", function(df.value)).collect())
    ]


def get_query_plan(frame: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        frame.explain("formatted")
    return output.getvalue()


@contextlib.contextmanager
def written_plans():
    """Yield a list that records the target and physical plan of each insertInto or Parquet write in the block."""
    plans = []

    def with_plan_capture(write):
        def wrapper(writer, target, *args, **kwargs):
            plans.append(
                (target, writer._df._jdf.queryExecution().executedPlan().toString())
            )
            write(writer, target, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in "insertInto", "parquet":
            patch.setattr(
                DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
            )
        yield plans


def get_table_location(table: DayPartitionedTable) -> Path:
    location_row = (
        table.spark.sql(f"DESCRIBE TABLE EXTENDED {table.name}")
        .filter("col_name = 'Location'")
        .first()
    )
    return Path(urlsplit(location_row.data_type).path)


def list_data_files(table: DayPartitionedTable) -> set[Path]:
    """Return all Parquet files under the table location, including those the catalog no longer lists."""
    return set(get_table_location(table).rglob("*.parquet"))


def undo_job_commit(output_dir: Path, files: set[Path]) -> None:
    """Move files back to _temporary to simulate a job killed after its tasks finish but before the job commit."""
    for file in files:
        staging_path = (
            output_dir
            / "_temporary/0/task_202606030000_0001_m_000000"
            / file.relative_to(output_dir)
        )
        staging_path.parent.mkdir(parents=True, exist_ok=True)
        file.rename(staging_path)


@contextlib.contextmanager
def stop_at(owner, name: str, call: int = 1, after: bool = False):
    """Inject a failure before or after the given call to a function, and assert that the block raises it."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def failing_wrapper(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, name, failing_wrapper)
        yield


@contextlib.contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def create_counting_model(spark) -> tuple[PythonModel, Accumulator]:
    """Return a stub model that reports text length as its confidence, and an accumulator counting classified texts."""
    text_count = spark.sparkContext.accumulator(0)

    def classify(texts):
        text_count.add(len(texts))
        return [("Positive", len(text)) for text in texts]

    return PythonModel(lambda: classify), text_count
