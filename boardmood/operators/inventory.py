"""Compares the days present in the store with the expected retention window."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, datediff, lit, when

from boardmood.functions.dates import WINDOW_DAYS, day_table_name


def collect_distinct_days(df: DataFrame) -> list[date]:
    """Return the distinct ``table_day`` values, oldest first. There is only one row per day, so collecting is safe."""
    return sorted(day for (day,) in df.select("table_day").distinct().collect())


def build_day_inventory(
    articles: DataFrame, run_day: date, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Return the row count, age and status of every stored day and every day in the retention window.

    A 'window' day that is not present indicates a missed crawl, and an 'overdue' day a missed retention run.
    """
    expected_days = articles.sparkSession.range(0, window_days, numPartitions=1).select(
        date_sub(lit(run_day), col("id").cast("int")).alias("table_day"),
        lit(0).alias("n_rows"),
    )
    counts = articles.select("table_day", lit(1).alias("n_rows")).unionByName(
        expected_days
    )
    age = datediff(lit(run_day), "table_day")
    status = (
        when(age < 0, "future")
        .when(age < window_days, "window")
        .when(age == window_days, "expiring")
    )
    return (
        counts.groupBy("table_day")
        .agg(F.sum("n_rows").alias("n_rows"))
        .select(
            "table_day",
            day_table_name(col("table_day")).alias("table_name"),
            (col("n_rows") > 0).alias("present"),
            "n_rows",
            age.alias("age_days"),
            status.otherwise("overdue").alias("status"),
        )
    )
