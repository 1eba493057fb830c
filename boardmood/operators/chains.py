"""Traverses link chains of any length, using a number of Spark jobs logarithmic in the chain length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, posexplode, struct

from boardmood.operators.hot_keys import lookup, will_be_broadcast
from boardmood.scratch import materialize

# Each iteration multiplies the stride by the growth factor and costs (factor - 1) joins. Broadcast joins are cheap to
# chain. A shuffle join first samples its input for hot keys, which is only cheap when that input is materialized.
BROADCAST_GROWTH_FACTOR = 4
SHUFFLE_GROWTH_FACTOR = 2


def traverse_chains(starts_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return ``(start_url, page_url, depth)`` for every page reachable from a start URL, stopping at the first cycle.

    ``starts_df`` must have distinct ``start_url`` values, and ``links_df`` at most one ``next_url`` per ``page_url``.

    Uses pointer jumping (Wyllie, 1979). At the start of each iteration, one table holds the first ``stride``
    pages of every path, plus a jump pointer from each page to the page ``stride`` links ahead. Joining the
    pointers onto both yields the same table for a longer stride. Pointers are the rows with a null depth. A
    cycle leads to pages already visited at a lower depth, which ends the path just as a missing link does.
    """
    depth = col("depth")
    is_jump = col("depth").isNull()
    paths_df = starts_df.select(
        col("start_url").alias("origin"),
        col("start_url").alias("url"),
        lit(0).alias("depth"),
    )
    jumps_df = links_df.select(
        col("page_url").alias("origin"), col("next_url").alias("url")
    )
    state_df = paths_df.unionByName(jumps_df, allowMissingColumns=True)
    stride = 1
    while True:
        growth_factor = (
            BROADCAST_GROWTH_FACTOR
            if will_be_broadcast(_jump_pointers(state_df))
            else SHUFFLE_GROWTH_FACTOR
        )
        state_df = materialize(_extend_paths(state_df, stride, growth_factor), "chains")
        stride = stride * growth_factor
        if state_df.filter(depth == stride - 1).isEmpty():
            return state_df.filter(~is_jump).toDF("start_url", "page_url", "depth")


def _jump_pointers(state_df: DataFrame) -> DataFrame:
    join_key = struct(lit(True).alias("live"), col("origin").alias("url"))
    return state_df.filter(col("depth").isNull()).select(join_key, "url")


def _extend_paths(state_df: DataFrame, stride: int, growth_factor: int) -> DataFrame:
    is_jump = col("depth").isNull()
    jumps_df = _jump_pointers(state_df)
    hop_cols = [f"stop_{hop}" for hop in range(growth_factor)]
    paths_df = state_df.withColumnRenamed("url", hop_cols[0])
    for src_col, dst_col in zip(hop_cols, hop_cols[1:]):
        # Give finished paths their own non-matching join keys to avoid skew on the null key.
        join_key = struct(
            col(src_col).isNotNull().alias("live"),
            coalesce(src_col, hop_cols[0]).alias("url"),
        )
        paths_df = lookup(
            paths_df.withColumn("key", join_key),
            jumps_df.toDF("key", dst_col),
            "key",
            "origin",
            "left",
        )
    exploded_df = paths_df.select(
        "origin", "depth", posexplode(array(*hop_cols)).alias("hops", "url")
    )
    return (
        exploded_df.filter(
            col("url").isNotNull() & (~is_jump | (col("hops") == growth_factor - 1))
        )
        .groupBy("origin", "url", is_jump)
        .agg(F.min(col("depth") + col("hops") * stride).alias("depth"))
        .select("origin", "url", "depth")
    )
