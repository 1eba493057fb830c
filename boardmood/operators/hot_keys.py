"""A salted join that handles skewed keys regardless of the session configuration."""

from collections import defaultdict
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit, pmod, sequence

MAX_HOT_KEYS = 4096
ROWS_PER_SALT = 500
SAMPLED_SHARE = 0.02

ColumnNames = str | Sequence[str]


def _as_list(names: ColumnNames) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def will_be_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within Spark's auto-broadcast join threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _salt_count(
    rows: DataFrame, key: list[str], size: str | None = None
) -> Column | None:
    """Build an expression for the number of salt buckets per key value, or return None if there are no hot keys."""
    max_salts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hash_expr = f"xxhash64({', '.join(f'`{name}`' for name in key)})"
    if size is None:
        fraction = SAMPLED_SHARE
        key_counts = (
            rows.selectExpr(f"{hash_expr} AS key")
            .sample(fraction, seed=0)
            .groupBy("key")
            .count()
        )
    else:
        fraction = 1
        key_counts = rows.select(expr(hash_expr).alias("key"), col(size).alias("count"))
    hot_keys = key_counts.filter(col("count") >= 2 * ROWS_PER_SALT * fraction).orderBy(
        desc("count")
    )
    keys_by_num_salts = defaultdict(list)
    for hashed_key, count in hot_keys.limit(MAX_HOT_KEYS).collect():
        num_salts = 1 << int(count / fraction / ROWS_PER_SALT).bit_length()
        keys_by_num_salts[min(num_salts, max_salts)].append(f"{hashed_key}L")
    cases = [
        f"WHEN {hash_expr} IN ({', '.join(keys)}) THEN {num_salts}"
        for num_salts, keys in keys_by_num_salts.items()
    ]
    return expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else None


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: ColumnNames,
    spread_by: ColumnNames,
    how: str = "inner",
    like: DataFrame | None = None,
    size: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key. The join key must have the same type on both sides.

    Unless the table is small enough to broadcast, hot keys are salted with a hash of ``spread_by``, and the matching
    table rows are replicated for each salt. Hot keys are detected by sampling, which affects only the partitioning,
    never the result. Sampling scans ``rows`` a second time, or ``like`` if given: a cheaper DataFrame with the same
    keys. Sampling is skipped if ``like`` has one row per key and ``size`` names a column bounding that key's row count.
    """
    key = _as_list(key)
    num_salts = (
        None
        if will_be_broadcast(table)
        else _salt_count(rows if like is None else like, key, size)
    )
    if num_salts is None:
        return rows.join(table, key, how)
    salt_col = f"salt_{uuid4().hex}"
    salted_rows = rows.withColumn(
        salt_col, pmod(F.hash(*_as_list(spread_by)), num_salts)
    )
    replicated_table = table.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_table, [*key, salt_col], how).drop(salt_col)
