"""Split a large table by key membership, choosing the join strategy by key count to minimize shuffling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from boardmood.llm.batches import temp_column_name
from boardmood.llm.steps import checkpoint_step
from boardmood.operators.sieves import SIEVE_WORDS, split_by_bloom_filter

MAX_BROADCAST_KEYS = 1_000_000
# With more keys, the Bloom filter would pass half of the non-matching rows, which no longer justifies a second scan.
MAX_PREFILTER_KEYS = 32 * SIEVE_WORDS


def _semi_and_anti_join(
    df: DataFrame, table: DataFrame, condition: Column
) -> tuple[DataFrame, DataFrame]:
    return df.join(table, condition, "left_semi"), df.join(
        table, condition, "left_anti"
    )


def split_by_membership(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows whose key is in the single-column ``keys_df`` and the rest, including null keys.

    Up to ``MAX_BROADCAST_KEYS`` distinct keys are broadcast to avoid shuffling ``df``. Larger sets use a regular join,
    with a Bloom filter prefilter for up to ``MAX_PREFILTER_KEYS`` keys. All strategies return the same result.
    """
    key_col = temp_column_name()
    distinct_keys = checkpoint_step(keys_df.toDF(key_col).distinct(), "listed_keys")
    n_keys = distinct_keys.count()
    condition = key == col(key_col)
    if n_keys <= MAX_BROADCAST_KEYS:
        return _semi_and_anti_join(df, broadcast(distinct_keys), condition)
    # Keep null keys out of the join, since they would all be shuffled to one partition.
    candidates = df.filter(key.isNotNull())
    excluded = df.filter(key.isNull())
    if n_keys <= MAX_PREFILTER_KEYS:
        candidates, filtered_out = split_by_bloom_filter(candidates, key, distinct_keys)
        excluded = excluded.union(filtered_out)
    matched, unmatched = _semi_and_anti_join(candidates, distinct_keys, condition)
    return matched, unmatched.union(excluded)
