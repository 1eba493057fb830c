"""Build the five dashboard panels for a report request."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, monotonically_increasing_id

from boardmood.concurrency import run_concurrently
from boardmood.functions.filters import get_keyword_error, get_range_start
from boardmood.functions.tokens import parse_tokens
from boardmood.operators.reports import (
    DETAIL_COLUMNS,
    Request,
    daily_trend,
    detail_rows,
    kpis,
    label_shares,
    newest_rows,
)
from boardmood.operators.terms import term_counts
from boardmood.operators.word_cloud import build_word_cloud
from boardmood.plans.analysis import get_analyzed_table
from boardmood.schemas import ARTICLE_KEY, REPORT_SNAPSHOT
from boardmood.scratch import materialize
from boardmood.sources.editions import Publication
from boardmood.sources.snapshot_csv import read_csv
from boardmood.sources.tables import read_parquet_if_exists, repartition_if_needed
from boardmood.sources.word_files import load_stop_words

TABLE_PREFIX = "table:"


def parse_token_lists(snapshot: DataFrame) -> DataFrame:
    """Parse a snapshot's serialized ``tokens`` column into arrays."""
    return snapshot.withColumn("tokens", parse_tokens(col("tokens")))


def load_report_input(
    spark: SparkSession, source: str, request: Request | None = None
) -> DataFrame:
    """Load analysed articles from a CSV snapshot, a ``.parquet`` snapshot, or a table given as ``table:NAME``.

    A missing snapshot yields an empty DataFrame. CSV rows without a ``row_id`` are assigned one in read order. Table
    reads are pruned to the day partitions that may contain articles in the request's range.
    """
    if source.startswith(TABLE_PREFIX):
        table = get_analyzed_table(spark, source.removeprefix(TABLE_PREFIX))
        if request is None or request.range_days is None:
            return table.read()
        return table.read(
            table.days_since(get_range_start(request.report_time, request.range_days))
        )
    if source.rstrip("/").endswith(".parquet"):
        return parse_token_lists(read_parquet_if_exists(spark, source, REPORT_SNAPSHOT))
    df = parse_token_lists(read_csv(spark, source, REPORT_SNAPSHOT))
    return df.withColumn("row_id", coalesce("row_id", monotonically_increasing_id()))


def build_dashboard(
    spark: SparkSession,
    source: str,
    request: Request,
    stop_words_path: str,
    output_path: str,
) -> dict[str, DataFrame]:
    """Atomically publish the 'kpi', 'trend', 'share', 'term' and 'detail' panels, and return the published panels.

    The source is read and filtered once. The panels are small jobs, so they run concurrently. A malformed
    keyword raises ``ValueError`` before any data is read.
    """
    if error := get_keyword_error(spark, request.keyword):
        raise ValueError(f"The keyword {request.keyword!r} is malformed: {error}.")
    selected = load_report_input(spark, source, request).filter(request.keeps())
    # Tables have no inherent row order, so the detail panel shows the newest articles first.
    key_columns, select_detail_rows = (
        (ARTICLE_KEY, newest_rows)
        if source.startswith(TABLE_PREFIX)
        else (["row_id"], detail_rows)
    )
    articles = materialize(
        selected.select(*key_columns, "tokens", *DETAIL_COLUMNS), "kept"
    )
    stop_words = load_stop_words(spark, stop_words_path)
    panel_builders = {
        "kpi": lambda: kpis(articles),
        "trend": lambda: daily_trend(articles),
        "share": lambda: label_shares(articles),
        "term": lambda: build_word_cloud(
            repartition_if_needed(articles),
            stop_words,
            word_counts=term_counts(articles, stop_words),
        ),
        "detail": lambda: select_detail_rows(articles),
    }

    def write_panel(name: str, version_dir: str) -> DataFrame:
        panel = panel_builders[name]()
        panel.write.parquet(f"{version_dir}/{name}")
        return spark.read.schema(panel.schema).parquet(f"{version_dir}/{name}")

    with Publication.at(spark, output_path).new_edition() as version_dir:
        return dict(
            zip(
                panel_builders,
                run_concurrently(
                    spark,
                    [
                        partial(write_panel, name, version_dir)
                        for name in panel_builders
                    ],
                ),
            )
        )


def read_panel(spark: SparkSession, dashboard_path: str, name: str) -> DataFrame:
    """Read one panel of the latest dashboard published at ``dashboard_path``."""
    version_dir = Publication(spark, dashboard_path).current()
    if version_dir is None:
        raise FileNotFoundError(f"No dashboard has been published at {dashboard_path}.")
    return spark.read.parquet(f"{version_dir}/{name}")
