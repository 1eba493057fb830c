"""Top-k operators in which no task receives more than k rows from each upstream task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, spark_partition_id

NUM_SALT_BUCKETS = 256
# Up to this k, a single task can rank the combined top-k rows of a very large number of upstream tasks.
SMALL_K_THRESHOLD = 100


def top_k(df: DataFrame, order_by: list[Column], k: int, rank_col: str) -> DataFrame:
    """Return the top ``k`` rows with a 1-based rank in ``rank_col``. ``order_by`` must be a total order."""
    # Spark warns about the unpartitioned window, but only k rows reach it.
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_group(
    df: DataFrame, group_cols: list[str], order_by: list[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows per group with a 1-based rank in ``rank_col``. ``order_by`` must be a total order.

    Spark limits each group to ``k`` rows per task before the shuffle, as long as ``k`` is at most 1,000. Above
    ``SMALL_K_THRESHOLD``, groups are first ranked within salt buckets, so a skewed group never lands in one task.
    """

    def rank_and_limit(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        ranked = candidates.withColumn(
            rank_col,
            row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by)),
        )
        return ranked.filter(col(rank_col) <= k)

    if k > SMALL_K_THRESHOLD:
        df = rank_and_limit(
            df.withColumn("salt", spark_partition_id() % NUM_SALT_BUCKETS),
            *group_cols,
            "salt"
        ).drop("salt")
    return rank_and_limit(df, *group_cols)
