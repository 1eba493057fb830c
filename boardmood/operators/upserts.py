"""Compute and apply the changes from upserting a batch of merged articles into the store.

New articles are inserted in full. For existing articles, only the title and vote badge are updated, even to null.
"""

from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from boardmood.operators.hot_keys import will_be_broadcast
from boardmood.operators.sieves import split_by_bloom_filter
from boardmood.schemas import ARTICLE_KEY, BODY_KEY, IMMUTABLE_COLUMNS, MUTABLE_COLUMNS

SEQUENCE_COLUMNS = ["first_seq", "last_seq"]
COLUMNS_BY_FLAG = {
    "is_earlier": [*IMMUTABLE_COLUMNS, "first_seq"],
    "is_later": [*MUTABLE_COLUMNS, "last_seq"],
}


def with_sequence_columns(articles: DataFrame) -> DataFrame:
    """Add null sequence numbers to articles from outside the item feed. They are treated as newer than stored rows."""
    missing_columns = [
        column for column in SEQUENCE_COLUMNS if column not in articles.columns
    ]
    return articles.select(
        "*", *(lit(None).cast("long").alias(column) for column in missing_columns)
    )


def join_stored_rows(
    incoming: DataFrame, stored: DataFrame, columns: list[str]
) -> DataFrame:
    """Left join the given stored columns as a struct named ``old``, which is null for new articles."""
    return incoming.join(
        stored.select(*ARTICLE_KEY, struct(*columns).alias("old")), ARTICLE_KEY, "left"
    )


def differs_from_stored() -> Column:
    """Return a null-safe condition that is true when the title or vote badge differs from ``old``."""
    return reduce(
        or_,
        (~col(column).eqNullSafe(col(f"old.{column}")) for column in MUTABLE_COLUMNS),
    )


def with_upsert_outcome(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Add ``old`` and each article's upsert ``outcome``: 'inserted', 'updated' or 'unchanged'."""
    outcome = (
        when(col("old").isNull(), "inserted")
        .when(differs_from_stored(), "updated")
        .otherwise("unchanged")
    )
    return join_stored_rows(incoming, stored, MUTABLE_COLUMNS).withColumn(
        "outcome", outcome
    )


def build_change_log(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each incoming article's upsert outcome, with its old and new title and vote badge."""
    old_and_new_columns = [
        col(source).alias(f"{prefix}_{column}")
        for column in MUTABLE_COLUMNS
        for prefix, source in (("old", f"old.{column}"), ("new", column))
    ]
    return with_upsert_outcome(incoming, stored).select(
        *ARTICLE_KEY, "outcome", *old_and_new_columns
    )


def get_pending_changes(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming articles that change the store, flagged ``is_new``, ``is_earlier`` or ``is_later``.

    Comparing sequence numbers makes the result independent of batch arrival order: a late-arriving item that
    predates the row's first item overwrites the immutable columns, and an item that predates the last update
    does not update the mutable ones. Stored bodies are not read, and unused incoming bodies are set to null.
    """
    old_last_seq = col("old.last_seq")
    new_last_seq = col("last_seq")
    is_later = when(new_last_seq.isNull(), differs_from_stored()).otherwise(
        old_last_seq.isNull() | (new_last_seq > old_last_seq)
    )
    flags = {
        "is_new": col("old").isNull(),
        "is_earlier": coalesce(col("first_seq") < col("old.first_seq"), lit(False)),
        "is_later": is_later,
    }
    writes_body = col("is_new") | col("is_earlier")
    return (
        join_stored_rows(incoming, stored, MUTABLE_COLUMNS + SEQUENCE_COLUMNS)
        .withColumns(flags | {"last_seq": coalesce(new_last_seq, old_last_seq)})
        .filter(reduce(or_, map(col, flags)))
        .withColumns(
            {column: when(writes_body, col(column)) for column in IMMUTABLE_COLUMNS}
        )
        .drop("old")
    )


def split_articles_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without a shuffle, into rows whose key may be in ``keys_df`` and rows whose key is not."""
    key_hash = xxhash64(*ARTICLE_KEY)
    return split_by_bloom_filter(df, key_hash, keys_df.select(key_hash.alias("key")))


def patch_rows(
    df: DataFrame,
    patches: DataFrame,
    columns_by_flag: dict[str, list[str]],
    use_bloom_filter: bool = True,
) -> DataFrame:
    """Update rows from the patch with the same key, overwriting each column group whose flag is set on the patch.

    If the patches are too large to broadcast, a Bloom filter lets rows with no patch skip the join and its shuffle.
    This scans both sides twice, so it only pays off for wide rows. Without ``use_bloom_filter``, rows are scanned once.
    """
    # Avoid a single struct: Spark would read and shuffle every field, including bodies, even if only titles are needed.
    patch_aliases = {
        column: f"patch_{column}"
        for column in chain(columns_by_flag, *columns_by_flag.values())
    }
    patched_columns = {
        column: when(col(patch_aliases[flag]), col(patch_aliases[column])).otherwise(
            col(column)
        )
        for flag, columns in columns_by_flag.items()
        for column in columns
    }
    aliased_patches = patches.select(
        *ARTICLE_KEY,
        *(col(column).alias(name) for column, name in patch_aliases.items()),
    )

    def apply_patches(candidates: DataFrame) -> DataFrame:
        return (
            candidates.join(aliased_patches, ARTICLE_KEY, "left")
            .withColumns(patched_columns)
            .drop(*patch_aliases.values())
        )

    if not use_bloom_filter or will_be_broadcast(aliased_patches):
        return apply_patches(df)
    candidates, unmatched = split_articles_by_bloom_filter(df, aliased_patches)
    return apply_patches(candidates).unionByName(unmatched)


def compact_changes(changes: DataFrame) -> DataFrame:
    """Return one change per article, taking each column group from the latest ``write_id`` that has its flag set."""
    latest_values = [
        max_by(column, when(col(flag), col("write_id"))).alias(column)
        for flag, columns in COLUMNS_BY_FLAG.items()
        for column in columns
    ]
    return changes.groupBy(*ARTICLE_KEY).agg(
        *latest_values, *(bool_or(flag).alias(flag) for flag in COLUMNS_BY_FLAG)
    )


def apply_changes(
    stored: DataFrame, changes: DataFrame, use_bloom_filter: bool = True
) -> DataFrame:
    """Apply the output of :func:`compact_changes` to the stored rows."""
    return patch_rows(stored, changes, COLUMNS_BY_FLAG, use_bloom_filter)


def filter_unprocessed_articles(articles: DataFrame, processed: DataFrame) -> DataFrame:
    """Return articles missing from ``processed``, or present only with a different ``first_seq`` (and thus body)."""
    body_key = struct(*BODY_KEY)
    return (
        articles.withColumn("body", body_key)
        .join(processed.select(body_key.alias("body")), "body", "left_anti")
        .drop("body")
    )
