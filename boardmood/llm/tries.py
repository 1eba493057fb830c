"""Assigns integer ids to the trie nodes of an arbitrarily large vocabulary, so that equal prefixes get equal ids.

Boundary words range-partition the sorted vocabulary, and each range is traversed independently. A node with words in
two ranges is a prefix of the boundary between them, so its id is derived from the boundaries, which all tasks share.
Any other node gets its id from the one range that contains it. Ids are not hashes, so they never collide.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import count, islice
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, left, lit, xxhash64
from pyspark.sql.types import ArrayType, LongType, StructType

from boardmood.llm.batches import Columns, temp_column_name, with_computed_columns

WORDS_PER_RANGE = 20_000
MAX_RANGES = 1 << 18
MAX_BOUNDARY_LENGTH = 63
IDS_PER_RANGE = 1 << 40


def _sample_range_boundaries(words_df: DataFrame) -> list[str]:
    """Return sorted prefixes of words sampled by hash. They only determine how words are partitioned across tasks."""
    sample_size = min(words_df.count() // WORDS_PER_RANGE, MAX_RANGES - 1)
    hashed_df = words_df.select(
        xxhash64(words_df[0]).alias("lot"), left(words_df[0], lit(MAX_BOUNDARY_LENGTH))
    )
    return sorted(
        {
            "",
            *(
                boundary
                for _, boundary in hashed_df.orderBy("lot").limit(sample_size).collect()
            ),
        }
    )


def _boundary_node_path(boundary: str, boundaries: list[str]) -> list[int]:
    """Return the node ids along a boundary. Each id encodes the first boundary with that prefix and the node's depth."""
    return [
        bisect_left(boundaries, boundary[:depth]) * (MAX_BOUNDARY_LENGTH + 1) + depth
        for depth in range(len(boundary) + 1)
    ]


def _count_shared_nodes(word: str, other: str) -> int:
    return len(commonprefix((word, other))) + 1


def iter_shared_paths(
    words: list[str], number: int, boundaries: list[str]
) -> Iterator[list[int]]:
    """Yield each word's node ids, from the root to the deepest node shared with another word or a boundary.

    ``words`` must be the sorted words of the range with index ``number``.
    """
    lower = boundaries[number]
    upper = boundaries[(number + 1) % len(boundaries)]
    path = _boundary_node_path(lower, boundaries)
    upper_path = _boundary_node_path(upper, boundaries)
    unused_ids = count((number + 1) * IDS_PER_RANGE)
    for prev_word, word, next_word in zip([lower, *words], words, [*words[1:], upper]):
        path = max(
            path[: _count_shared_nodes(word, prev_word)],
            upper_path[: _count_shared_nodes(word, upper)],
            key=len,
        )
        path += islice(
            unused_ids, max(_count_shared_nodes(word, next_word) - len(path), 0)
        )
        yield path


def with_trie_nodes(
    df: DataFrame, word_expr: Column, nodes_col: str, rank_col: str
) -> DataFrame:
    """Add each word's path from :func:`iter_shared_paths` as ``nodes_col``, and an integer sort key as ``rank_col``.

    Ranks sort in the same order as the words, which must be distinct and non-null. The input is scanned three times,
    so it should be cached or materialized.
    """
    word_col = temp_column_name()
    range_id_col = temp_column_name()
    boundaries_bc = df.sparkSession.sparkContext.broadcast(
        _sample_range_boundaries(df.select(word_expr))
    )

    def assign_ranges(words: pa.Array) -> Columns:
        return {
            range_id_col: [
                bisect_right(boundaries_bc.value, word) - 1
                for word in words.to_pylist()
            ]
        }

    def traverse_range(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        range_id = key[0].as_py()
        sorted_group = group.sort_by(word_col)
        paths = pa.array(
            iter_shared_paths(
                sorted_group[word_col].to_pylist(), range_id, boundaries_bc.value
            ),
            pa.list_(pa.int64()),
        )
        ranks = pa.array(
            range(
                range_id * IDS_PER_RANGE, range_id * IDS_PER_RANGE + len(sorted_group)
            ),
            pa.int64(),
        )
        return (
            sorted_group.drop_columns([word_col, range_id_col])
            .append_column(nodes_col, paths)
            .append_column(rank_col, ranks)
        )

    keyed_df = with_computed_columns(
        df.withColumn(word_col, word_expr),
        col(word_col),
        assign_ranges,
        f"{range_id_col} bigint",
    )
    schema = (
        StructType(list(df.schema))
        .add(nodes_col, ArrayType(LongType()))
        .add(rank_col, LongType())
    )
    return keyed_df.groupBy(range_id_col).applyInArrow(traverse_range, schema)
