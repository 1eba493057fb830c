"""Bloom filter that prefilters wide rows against any number of keys during the scan, without shuffling the rows."""

from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

SIEVE_WORDS = 1 << 20
BLOOM_NUM_HASHES = 3


def _bloom_word_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Return a hash's word index in a blocked Bloom filter and its bitmask within that word."""
    one = lit(1).cast("bigint")
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BLOOM_NUM_HASHES)
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    return shiftrightunsigned(key_hash, 6 * BLOOM_NUM_HASHES) % SIEVE_WORDS, mask


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in the single-column ``keys`` and rows whose key definitely is not.

    The Bloom filter is a broadcast table of at most ``SIEVE_WORDS`` integer pairs, regardless of the number of keys.
    More keys only increase the false positive rate.
    """
    hash_col, word_col, bits_col = (
        f"{name}_{uuid4().hex}" for name in ("hashed", "word", "bits")
    )
    build_word, build_mask = _bloom_word_and_mask(xxhash64(keys[0]))
    bloom_filter = broadcast(
        keys.withColumn(word_col, build_word)
        .groupBy(word_col)
        .agg(bit_or(build_mask).alias(bits_col))
    )
    # Cast first because hashes depend on the data type. The explode stops Spark recomputing the hash for every probe.
    probe_df = df.withColumn(
        hash_col, explode(array(xxhash64(key.try_cast(keys.schema[0].dataType))))
    )
    probe_word, probe_mask = _bloom_word_and_mask(col(hash_col))
    might_contain = (probe_word == col(word_col)) & (
        col(bits_col).bitwiseAND(probe_mask) == probe_mask
    )
    return probe_df.join(bloom_filter, might_contain, "left_semi").drop(
        hash_col
    ), probe_df.join(bloom_filter, might_contain, "left_anti").drop(hash_col)
