"""Dashboard queries on the analyzed snapshot."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from boardmood.functions.measures import safe_divide
from boardmood.operators import reports, saved_filters
from boardmood.operators.estimates import estimate_confidence_quantiles
from boardmood.operators.reports import Request
from boardmood.plans.dashboard import TABLE_PREFIX, build_dashboard
from boardmood.queries.inputs import REPORT_TIME, create_analyzed_copy
from boardmood.scratch import new_scratch_path
from boardmood.sources.tables import read_table, get_table_path

BUSIEST_STOCK_THIS_WEEK = Request(REPORT_TIME, range_days=7, keyword="zelvo")
LAST_DAY = Request(REPORT_TIME, range_days=1)
TWO_STOCKS_THIS_MONTH = Request(REPORT_TIME, range_days=30, keyword="zelvo|évorq")


def _read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_snapshot")


def _read_snapshot_and_filters(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_snapshot(spark, data_dir), read_table(
        spark, data_dir, "report_filters"
    )


def search_titles(
    spark: SparkSession, data_dir: str, request: Request = TWO_STOCKS_THIS_MONTH
) -> DataFrame:
    """Return the articles in the request's time range whose title matches its keyword."""
    return (
        _read_snapshot(spark, data_dir)
        .filter(request.keeps())
        .select("row_id", *reports.DETAIL_COLUMNS)
    )


def sentiment_kpis(
    spark: SparkSession, data_dir: str, report_time: datetime = REPORT_TIME
) -> DataFrame:
    """Compute the sentiment KPIs for each of the dashboard's time ranges."""
    return reports.kpis_by_range(_read_snapshot(spark, data_dir), report_time)


def daily_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per day and label for the trend chart."""
    return reports.daily_trend(_read_snapshot(spark, data_dir))


def sentiment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each label's article count and share for the donut chart."""
    return reports.label_shares(_read_snapshot(spark, data_dir))


def most_confident_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's highest-confidence positive and negative articles, to help explain changes in the trend."""
    return reports.get_most_confident_articles(_read_snapshot(spark, data_dir))


def rolling_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a gap-filled daily series of article volume and net sentiment over a trailing 7-day window."""
    return reports.rolling_sentiment(_read_snapshot(spark, data_dir))


def author_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate article volume and sentiment by author, to show who drives overall sentiment."""
    return reports.author_sentiment(_read_snapshot(spark, data_dir))


def category_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate article volume and sentiment by post category, such as news or questions."""
    return reports.category_sentiment(_read_snapshot(spark, data_dir))


def votes_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily sentiment trend weighted by reader votes."""
    return reports.votes_by_sentiment(_read_snapshot(spark, data_dir))


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of model confidence per day and label, for drift monitoring."""
    return estimate_confidence_quantiles(_read_snapshot(spark, data_dir))


def filter_kpis(
    spark: SparkSession, data_dir: str, report_time: datetime = REPORT_TIME
) -> DataFrame:
    """Compute the sentiment KPIs for each saved filter."""
    return saved_filters.kpis_per_filter(
        *_read_snapshot_and_filters(spark, data_dir), report_time
    )


def filter_trends(
    spark: SparkSession, data_dir: str, report_time: datetime = REPORT_TIME
) -> DataFrame:
    """Compute the daily trend for each saved filter, such as a watched stock."""
    return saved_filters.trend_per_filter(
        *_read_snapshot_and_filters(spark, data_dir), report_time
    )


def filter_detail_rows(
    spark: SparkSession, data_dir: str, report_time: datetime = REPORT_TIME
) -> DataFrame:
    """Return the detail rows used to spot-check each saved filter."""
    return saved_filters.detail_rows_per_filter(
        *_read_snapshot_and_filters(spark, data_dir), report_time
    )


def dashboard_report(
    spark: SparkSession, data_dir: str, request: Request = BUSIEST_STOCK_THIS_WEEK
) -> DataFrame:
    """Run the report job, and return its five panels as one table of ``(panel, item, n, figure)``."""
    return _panels_as_rows(
        spark, data_dir, get_table_path(data_dir, "report_snapshot"), request
    )


def analyzed_table_report(
    spark: SparkSession, data_dir: str, request: Request = LAST_DAY
) -> DataFrame:
    """Build the :func:`dashboard_report` output from the analyzed table, pruning partitions outside the time range."""
    return _panels_as_rows(
        spark,
        data_dir,
        TABLE_PREFIX + create_analyzed_copy(spark, data_dir).name,
        request,
    )


def _panels_as_rows(
    spark: SparkSession, data_dir: str, snapshot_source: str, request: Request
) -> DataFrame:
    stop_words_path = get_table_path(data_dir, "stopword_lines")
    panels = build_dashboard(
        spark,
        snapshot_source,
        request,
        stop_words_path,
        new_scratch_path(spark, "panels"),
    )
    detail_key = panels["detail"].drop(*reports.DETAIL_COLUMNS).columns
    kpi_columns = [
        col(f"n_{kpi}").alias(kpi) for kpi in ("total", "positive", "negative")
    ]
    panels["kpi"] = panels["kpi"].unpivot("n_total", kpi_columns, "card", "n")

    def normalize_panel(
        panel: str, item: Column, n: Column | None, figure: Column | None
    ) -> DataFrame:
        columns = (
            lit(panel),
            item.cast("string"),
            lit(n).cast("long"),
            lit(figure).cast("double"),
        )
        return panels[panel].select(*columns).toDF("panel", "item", "n", "figure")

    return reduce(
        DataFrame.union,
        [
            normalize_panel(
                "kpi",
                col("card"),
                col("n"),
                safe_divide(100 * col("n"), col("n_total")),
            ),
            normalize_panel(
                "trend", concat_ws("|", *reports.TREND_KEY), col("n_articles"), None
            ),
            normalize_panel(
                "share", col("sentiment_label"), col("n_articles"), col("share")
            ),
            normalize_panel("term", col("term"), col("n"), col("weight")),
            normalize_panel(
                "detail", concat_ws("|", *detail_key), None, col("sentiment_score")
            ),
        ],
    )
