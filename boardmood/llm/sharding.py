"""Size-bounded sharding with extendible hashing (Fagin et al. 1979).

A shard contains the documents that share a hash prefix. Only oversized shards are split on the next bit, so adding
data or lowering the limit refines the layout and never moves a document between unrelated shards.

The directory is a DataFrame with one entry per non-empty prefix at the global depth. The few entries that are still
oversized at that depth get a separate, deeper level, which avoids doubling the whole directory.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from boardmood.llm.batches import temp_column_name
from boardmood.scratch import materialize

SHARD_BYTES = 16 << 20
HASH_BITS = 62
SPARE_BITS = 2
BITS_PER_LEVEL = 8
_SHARD_COLUMNS = ("shard_id", "shard_depth", "shard_bytes")


def _document_hash() -> Column:
    return shiftrightunsigned(
        xxhash64(col("doc_id").cast("bigint"), "text"), 64 - HASH_BITS
    )


def _bucket_id(doc_hash: Column, depth: int) -> Column:
    """Return the hash prefix with a leading 1 bit, so that bucket ``n`` splits into ``2n`` and ``2n + 1``."""
    return shiftright(doc_hash, HASH_BITS - depth) + (1 << depth)


def text_bytes() -> Column:
    """Return the size of a document's text in UTF-8 bytes, or 0 if it is null."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint")


@dataclass(frozen=True)
class ShardDirectory:
    """Maps each level's depth to the shard of every ``entry`` (a bucket of that depth) resolved at that level."""

    levels: dict[int, DataFrame]


def _split_buckets(
    df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Map each entry of a level to its shallowest bucket that needs no split, or to nulls if there is none yet."""
    aggregates = [
        F.sum("bytes").alias("bytes"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    ]
    entries = df.groupBy(_bucket_id(col("low"), max_depth).alias("entry")).agg(
        *aggregates
    )
    ancestors = (
        materialize(entries, "shard_entries")
        .withColumn("shard_depth", explode(sequence(lit(min_depth), lit(max_depth))))
        .withColumn("shard_id", expr(f"shiftright(entry, {max_depth} - shard_depth)"))
    )

    def must_split(size: Column, low: Column, high: Column) -> Column:
        return (size > max_bytes) & (low < high)

    siblings = Window.partitionBy(shiftright("shard_id", 1))
    parent_splits = must_split(
        F.sum("bytes").over(siblings),
        F.min("low").over(siblings),
        F.max("high").over(siblings),
    )
    shards = (
        ancestors.groupBy("shard_id", "shard_depth")
        .agg(*aggregates)
        .withColumn("reached", parent_splits | (col("shard_depth") == min_depth))
        .filter(col("reached") & ~must_split(col("bytes"), col("low"), col("high")))
        .select(
            "shard_id", "shard_depth", col("bytes").alias("shard_bytes"), "low", "high"
        )
    )
    entry_range = sequence(
        _bucket_id(col("low"), max_depth), _bucket_id(col("high"), max_depth)
    )
    resolved = shards.select(explode(entry_range).alias("entry"), *_SHARD_COLUMNS)
    return (
        ancestors.filter(col("shard_depth") == max_depth)
        .select("entry")
        .join(resolved, "entry", "left")
    )


def build_shard_directory(
    docs: DataFrame, max_bytes: int = SHARD_BYTES
) -> ShardDirectory:
    """Split buckets until each holds at most ``max_bytes`` of text. Only hashes and sizes are shuffled.

    The hash covers both ``doc_id`` and ``text``, so duplicate texts and null or duplicate ids do not cause skew. Data
    that cannot be split (a single oversized text, or rows equal in both columns) gets its own shard over the limit.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive.")
    sizes = materialize(
        docs.select(_document_hash().alias("low"), text_bytes().alias("bytes")),
        "shard_sizes",
    )
    pending = sizes.withColumn("high", col("low"))
    total_bytes = pending.agg(F.sum(least("bytes", lit(max_bytes)))).first()[0] or 0
    levels = {}
    min_depth = 0
    max_depth = min((total_bytes // max_bytes).bit_length() + SPARE_BITS, HASH_BITS)
    while True:
        level = materialize(
            _split_buckets(pending, min_depth, max_depth, max_bytes), "shard_directory"
        )
        levels[max_depth] = level.filter(col("shard_id").isNotNull())
        oversized = level.filter(col("shard_id").isNull()).select("entry")
        if oversized.isEmpty():
            return ShardDirectory(levels)
        remaining = pending.join(
            oversized, _bucket_id(col("low"), max_depth) == col("entry"), "left_semi"
        )
        pending = materialize(remaining, "shard_sizes")
        min_depth = max_depth + 1
        max_depth = min(max_depth + BITS_PER_LEVEL, HASH_BITS)


def with_shards(docs: DataFrame, directory: ShardDirectory) -> DataFrame:
    """Add ``shard_id``, ``shard_depth`` and ``shard_bytes`` to the documents from which the directory was built.

    In binary, a shard's id is a 1 followed by the ``shard_depth`` hash bits that its documents share.
    """
    hash_col, shard_cols = temp_column_name(), []
    joined = docs.withColumn(hash_col, _document_hash())
    for depth, level in directory.levels.items():
        entry_col = temp_column_name()
        shard_col = temp_column_name()
        entries = level.select(
            col("entry").alias(entry_col), struct(*_SHARD_COLUMNS).alias(shard_col)
        )
        joined = joined.join(
            entries, _bucket_id(col(hash_col), depth) == col(entry_col), "left"
        ).drop(entry_col)
        shard_cols.append(shard_col)
    return joined.withColumns(
        {field: coalesce(*shard_cols)[field] for field in _SHARD_COLUMNS}
    ).drop(hash_col, *shard_cols)


def write_shards(
    docs: DataFrame, output_dir: str, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard under ``output_dir/shard_id=N`` and return the rows read back from there."""
    sharded = with_shards(docs, build_shard_directory(docs, max_bytes))
    sharded.repartition("shard_id").write.partitionBy("shard_id").parquet(
        output_dir, compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(output_dir)
