"""Finds duplicate sources that are missed when only the earliest document with each min-hash is compared.

Text segments whose windows first occurred at the same location form a neighbourhood, and large neighbourhoods are
split into size-bounded partitions (the ``shelf`` column). The shingles that a segment shares with its earlier
neighbours give an upper bound on what any one of them can add to its cuts. Each such candidate match needs only one
source. A segment therefore probes the earlier segments of its partition in batches that double in size, then other
partitions in batches that also grow, and stops as soon as no candidates remain.

A source is considered only if it contains one of a candidate's rarest shingles. Its windows are joined and its words
verified only if the shared shingles still yield a candidate. All of this runs within a task, so segment pairs are
never shuffled.
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    ceil,
    col,
    collect_set,
    exists,
    explode,
    flatten,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boardmood.llm.arrays import (
    count_interval_coverage,
    from_list_array,
    mix64,
    sizes_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
    run_start_mask,
    take_rows,
    to_list_array,
)
from boardmood.llm.batches import Columns, to_record_batch
from boardmood.llm.collisions import find_key_collisions
from boardmood.llm.compact_windows import find_covered_spans
from boardmood.llm.passage_search import (
    REPEAT_MARKER,
    Arrays,
    PassageSearch,
    shingle_packed_words,
)
from boardmood.llm.steps import checkpoint_step
from boardmood.operators.hot_keys import lookup

SHELF_WORDS = 200_000
# Most partitions are far from full, so they are searched together in groups of about this many words.
WORDS_PER_GROUP = 400_000
MIN_GROUPS = 32
PARTITION_GROWTH_FACTOR = 8
WORK_PER_CHUNK = 100_000
SLOTS_PER_SHINGLE = 64

_SEGMENT_KEY_COLUMNS = ["neighbourhood", "doc_id", "origin"]
_CUT_SCHEMA = "source_id bigint, first int, end int"
_PROBE_SCHEMA = (
    "neighbourhood bigint, doc_id bigint, origin int, text_key bigint, shelf bigint, n_shelves bigint, words binary, "
    f"cuts array<struct<{_CUT_SCHEMA}>>, wanted array<int>"
)
_MATCH_SCHEMA = (
    f"neighbourhood bigint, doc_id bigint, origin int, text_key bigint, {_CUT_SCHEMA}"
)
_LOW_32_MASK = 0xFFFFFFFF


def _iter_work_chunks(costs: np.ndarray) -> Iterator[slice]:
    """Yield consecutive slices that each have a total cost of about ``WORK_PER_CHUNK``."""
    starts = np.flatnonzero(run_start_mask(np.cumsum(costs) // WORK_PER_CHUNK))
    return (slice(start, end) for start, end in pairwise([*starts, len(costs)]))


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values. Sorting integers is several times faster than hash-based ``numpy.unique``."""
    sorted_values = np.sort(values, axis=None)
    return sorted_values[run_start_mask(sorted_values)]


def _equi_join_indices(left: np.ndarray, right: np.ndarray) -> Arrays:
    """Return the left and right indices of all pairs of equal values."""
    order = np.argsort(right)
    low, high = (
        np.searchsorted(right[order], left, side) for side in ("left", "right")
    )
    return (
        np.repeat(np.arange(len(left)), high - low),
        order[concat_ranges(low, high - low)],
    )


class SegmentPartition:
    """The segments of one task, sorted by neighbourhood and id. Segments are only compared within a neighbourhood.

    A segment holds the ``words`` of a document starting at ``origin``. Cuts are parallel arrays of the segment's row,
    the start and end word positions in the document, and the earliest source.
    """

    def __init__(self, table: pa.Table, search: PassageSearch):
        self.rows = (
            table.sort_by([(name, "ascending") for name in _SEGMENT_KEY_COLUMNS])
            .combine_chunks()
            .to_batches()[0]
        )
        self.search, (neighbourhood, self.doc, self.origin) = search, (
            self.rows[name].to_numpy() for name in _SEGMENT_KEY_COLUMNS
        )
        self.tokens, self.offsets = shingle_packed_words(
            self.rows["words"], search.shingle_words
        )
        self.owner, self.sizes, row_ids = (
            offsets_to_row_ids(self.offsets),
            np.diff(self.offsets),
            np.arange(len(self.doc)),
        )
        shingle_keys = self.tokens.view(np.int64) + neighbourhood[self.owner]
        self.keys, first_index, self.key_number, self.n_holders = np.unique_all(
            shingle_keys
        )
        self.earliest_doc = self.doc[self.owner[first_index]]
        self.familiar = self.earliest_doc[self.key_number] < self.doc[self.owner]
        # A segment's possible sources run from its neighbourhood's first row up to its document's first row.
        self.first_source = np.maximum.accumulate(
            row_ids * run_start_mask(neighbourhood)
        )
        self.end_source = np.maximum.accumulate(
            row_ids * run_start_mask(neighbourhood, self.doc)
        )

    def given_cuts(self) -> Arrays:
        """Return the merged cuts from the input's ``cuts`` column."""
        cuts, offsets = from_list_array(self.rows["cuts"])
        source, first, end = (
            field.to_numpy().astype(np.int64) for field in cuts.flatten()
        )
        return _merge_spans(offsets_to_row_ids(offsets), first, end, source)

    def is_cut(self, cuts: Arrays) -> np.ndarray:
        """Flag shingles that overlap a cut. A match below the minimum length counts only once others extend it."""
        row, first, end, _ = (
            array[cuts[2] - cuts[1] >= self.search.min_words] for array in cuts
        )
        bounds = first - self.search.shingle_words + 1, end
        low, high = (
            self.offsets[row] + (bound - self.origin[row]).clip(0, self.sizes[row])
            for bound in bounds
        )
        return count_interval_coverage(low, high, len(self.tokens)) > 0

    def at_stake(self, starts: np.ndarray, chained: np.ndarray) -> np.ndarray:
        """Flag shingles that are covered by one of the given candidate matches."""
        return chained | (
            count_interval_coverage(starts, starts + self.search.width, len(chained))
            > 0
        )

    def completed(
        self, cuts: Arrays, is_query: np.ndarray, is_source: np.ndarray
    ) -> Arrays:
        """Extend the cuts with matches between the query segments and the source segments."""
        postings = _sorted_unique(
            ((self.key_number << 32) + self.owner)[is_source[self.owner]]
        )
        n_tried = 0
        while True:
            is_query = is_query & (self.end_source - self.first_source > n_tried)
            is_cut = self.is_cut(cuts)
            positions = concat_ranges(self.offsets[:-1][is_query], self.sizes[is_query])
            starts, chained = self.search.prospects(
                self.familiar[positions], is_cut[positions], self.owner[positions]
            )
            probes = np.concatenate(
                [self._telling(positions, chained), *self._rarest(positions[starts])]
            )
            if not len(probes):
                return cuts
            for pairs in self._pairs(probes, postings, n_tried, 2 * n_tried + 1):
                if len((candidate_pairs := self._promising(*pairs, is_cut))[0]):
                    cuts = _merge_spans(
                        *map(np.concatenate, zip(cuts, self.matches(*candidate_pairs)))
                    )
            is_query = np.bincount(self.owner[probes], minlength=len(is_query)) > 0
            n_tried = 2 * n_tried + 1

    def _telling(self, places: np.ndarray, chained: np.ndarray) -> np.ndarray:
        """Return the chained shingles, dropping each segment's most frequent ones unless they alone form a match."""
        row = self.owner[places]
        frequency = self.n_holders[self.key_number[places]] * chained
        max_frequency = np.zeros(len(self.doc), np.int64)
        np.maximum.at(max_frequency, row, frequency)
        is_frequent = chained & (2 * frequency >= max_frequency[row])
        return places[chained & ~is_frequent | self.search.chained(is_frequent, row)]

    def _rarest(self, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield enough of each subsequence's rarest shingles that any matching source must contain at least one."""
        width = self.search.width
        max_misses = self.search.width - self.search.needed
        for chunk in _iter_work_chunks(np.full(len(starts), width)):
            positions = starts[chunk, None] + np.arange(width)
            sort_keys = (
                self.n_holders[self.key_number[positions]] * self.familiar[positions]
                << 32
            ) + positions
            rarest = (
                _sorted_unique(np.partition(sort_keys, max_misses)[:, : max_misses + 1])
                & _LOW_32_MASK
            )
            yield rarest[self.familiar[rarest]]

    def _pairs(
        self, probes: np.ndarray, postings: np.ndarray, low: int, high: int
    ) -> Iterator[Arrays]:
        """Pair each segment with those of its sources in ``[low, high)`` that contain one of its probe shingles."""
        queries = _sorted_unique((self.owner[probes] << 32) + self.key_number[probes])
        row = queries >> 32
        key = (queries & _LOW_32_MASK) << 32
        bounds = self.first_source[row] + low, np.minimum(
            self.first_source[row] + high, self.end_source[row]
        )
        first, end = (np.searchsorted(postings, key + bound) for bound in bounds)
        for chunk in _iter_work_chunks(end - first):
            sizes = (end - first)[chunk]
            pairs = _sorted_unique(
                (np.repeat(row[chunk], sizes) << 32)
                + (postings[concat_ranges(first[chunk], sizes)] & _LOW_32_MASK)
            )
            for pair_chunk in _iter_work_chunks(self.sizes[pairs >> 32]):
                yield pairs[pair_chunk] >> 32, pairs[pair_chunk] & _LOW_32_MASK

    @cached_property
    def _holdings(self) -> np.ndarray:
        """A single-hash Bloom filter of each segment's shingles. False positives only cost extra work."""
        bloom_filter = np.zeros(SLOTS_PER_SHINGLE * len(self.tokens), bool)
        bloom_filter[self._slots(self.owner, self.tokens)] = True
        return bloom_filter

    def _slots(self, row: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        high_bits = (tokens >> 32).view(np.int64)
        return SLOTS_PER_SHINGLE * self.offsets[row] + (
            SLOTS_PER_SHINGLE * self.sizes[row] * high_bits >> 32
        )

    def _promising(
        self, row: np.ndarray, source: np.ndarray, is_cut: np.ndarray
    ) -> Arrays:
        pair = offsets_to_row_ids(sizes_to_offsets(self.sizes[row]))
        positions = concat_ranges(self.offsets[row], self.sizes[row])
        is_shared = (
            self._holdings[self._slots(source[pair], self.tokens[positions])]
            & self.familiar[positions]
        )
        starts, chained = self.search.prospects(is_shared, is_cut[positions], pair)
        candidates = _sorted_unique(np.append(pair[starts], pair[chained]))
        return row[candidates], source[candidates]

    def matches(self, row: np.ndarray, source: np.ndarray) -> Arrays:
        """Interval-join the compact windows of each segment pair and verify the ranges where enough of them agree."""
        segments = np.union1d(row, source)
        key, hash_id, segment_idx, center, first, end = self.search.windows(
            *take_rows(self.tokens, self.offsets, segments)
        )
        pair, left = _equi_join_indices(row, segments[segment_idx])
        matched, right = _equi_join_indices(
            key[left] + mix64(source[pair]), key + mix64(segments[segment_idx])
        )
        pair, left = pair[matched], left[matched]
        shift = center[right] - center[left]
        voter = np.where(hash_id[left] == REPEAT_MARKER, -1 - left, center[left])
        overlap = np.maximum(first[left], first[right] - shift), np.minimum(
            end[left], end[right] - shift
        )
        vote, low, high = self.search.voted_lines(pair, shift, voter, *overlap)

        pair, shift = pair[vote], shift[vote]
        limits = (
            high + self.search.width - 1,
            self.sizes[row[pair]],
            self.sizes[source[pair]] - shift,
        )
        n_shingles = np.minimum.reduce(limits) - low
        starts = self.offsets[row[pair]] + low, self.offsets[source[pair]] + low + shift
        aligned_tokens = (
            self.tokens[concat_ranges(start, n_shingles)] for start in starts
        )
        diagonal, begins, ends, drift, is_match = self.search.compared(
            *aligned_tokens, sizes_to_offsets(n_shingles)
        )
        runs = (
            pair[diagonal],
            low[diagonal] + begins,
            low[diagonal] + ends,
            shift[diagonal] + drift,
        )
        pair, begins, ends = self.search.judged(*runs, is_match)
        return (
            row[pair],
            self.origin[row[pair]] + begins,
            self.origin[row[pair]] + ends,
            self.doc[source[pair]],
        )


def _merge_spans(
    row: np.ndarray, first: np.ndarray, end: np.ndarray, source: np.ndarray
) -> Arrays:
    span_row, low, high = find_covered_spans(row, first, end, 1)
    earliest_source = np.full(len(span_row), np.iinfo(np.int64).max)
    np.minimum.at(
        earliest_source,
        np.searchsorted((span_row << 32) + low, (row << 32) + first, "right") - 1,
        source,
    )
    return span_row, low, high, earliest_source


def _find_cross_partition_shingles(
    segments: DataFrame, n_words: int, search: PassageSearch
) -> DataFrame:
    """Return each ``group``'s shingle keys that occur elsewhere in their neighbourhood, at or before ``doc_id``."""

    def get_first_occurrences(batch: pa.RecordBatch) -> Columns:
        results = []
        for group in batch["group"].unique():
            partition = SegmentPartition(
                pa.table(batch.filter(batch["group"].to_numpy() == group.as_py())),
                search,
            )
            results.append(
                (
                    partition.keys,
                    partition.earliest_doc,
                    np.full(len(partition.keys), group.as_py()),
                )
            )
        return dict(zip(["key", "doc_id", "group"], map(np.concatenate, zip(*results))))

    multi_partition = (
        segments.where("n_shelves > 1")
        .select(*_SEGMENT_KEY_COLUMNS, "words", "group")
        .repartition("group")
    )
    return find_key_collisions(
        multi_partition.sortWithinPartitions("group"),
        get_first_occurrences,
        n_words,
        group="i8",
    ).where("NOT leads")


def _search_within_partitions(
    segments: DataFrame, remote_shingles: DataFrame, search: PassageSearch
) -> DataFrame:
    """Return the segments that had candidates, with updated ``cuts`` and unresolved shingle positions (``wanted``)."""
    schema = to_arrow_schema(StructType.fromDDL(_PROBE_SCHEMA))

    def search_group(table: pa.Table, remote: pa.Table) -> pa.Table:
        partition = SegmentPartition(table, search)
        all_rows = np.ones(len(table), bool)
        min_remote_doc = np.full(len(partition.keys), np.iinfo(np.int64).max)
        np.minimum.at(
            min_remote_doc,
            np.searchsorted(partition.keys, remote["key"].to_numpy()),
            remote["doc_id"].to_numpy(),
        )
        seen_earlier = partition.familiar | (
            min_remote_doc[partition.key_number] <= partition.doc[partition.owner]
        )

        def find_unresolved(cuts: Arrays) -> np.ndarray:
            is_cut = partition.is_cut(cuts)
            return np.flatnonzero(
                partition.at_stake(
                    *search.prospects(seen_earlier, is_cut, partition.owner)
                )
                & seen_earlier
                & ~is_cut
            )

        query_rows = _sorted_unique(
            partition.owner[find_unresolved(partition.given_cuts())]
        )
        row, first, end, source = cuts = partition.completed(
            partition.given_cuts(), all_rows, all_rows
        )
        cut_structs = pa.StructArray.from_arrays(
            [source, first, end], ["source_id", "first", "end"]
        )
        positions = find_unresolved(cuts)
        doc_positions = (
            positions
            + (partition.origin - partition.offsets[:-1])[partition.owner[positions]]
        )
        result_columns = {
            "cuts": to_list_array(
                cut_structs, np.searchsorted(row, np.arange(len(table) + 1))
            ),
            "wanted": to_list_array(
                doc_positions, np.searchsorted(positions, partition.offsets)
            ),
        }
        return (
            pa.table(
                {name: partition.rows[name] for name in schema.names[:-2]}
                | result_columns
            )
            .take(query_rows)
            .cast(schema)
        )

    return (
        segments.groupBy("group")
        .cogroup(remote_shingles.groupBy("group"))
        .applyInArrow(search_group, _PROBE_SCHEMA)
    )


def _search_across_partitions(
    sources: DataFrame, queries: DataFrame, search: PassageSearch
) -> DataFrame:
    """Match query segments against the source segments in their ``group`` and return new or extended cuts."""
    schema = to_arrow_schema(StructType.fromDDL(_MATCH_SCHEMA))

    def search_group(table: pa.Table) -> pa.Table:
        partition = SegmentPartition(table, search)
        is_source = partition.rows["is_host"].to_numpy(zero_copy_only=False)
        input_cuts = partition.given_cuts()
        row, first, end, source = partition.completed(input_cuts, ~is_source, is_source)
        bounds = zip((first, end), input_cuts[1:])
        is_unchanged = [
            np.isin((row << 32) + new, (input_cuts[0] << 32) + old)
            for new, old in bounds
        ]
        key_columns = {
            name: partition.rows[name].take(row) for name in schema.names[:-3]
        }
        cuts = to_record_batch(
            key_columns | {"source_id": source, "first": first, "end": end}, schema
        )
        return pa.table(cuts.filter(~np.logical_and(*is_unchanged)))

    combined = sources.withColumn("is_host", lit(True)).unionByName(
        queries.withColumn("is_host", lit(False))
    )
    return combined.groupBy("group").applyInArrow(search_group, _MATCH_SCHEMA)


def _merge_cross_partition_cuts(
    pending: DataFrame, new_cuts: DataFrame, search: PassageSearch
) -> DataFrame:
    """Add cuts from other partitions to the pending segments and drop the ``wanted`` shingles they overlap."""

    def is_uncut(position: Column) -> Column:
        passages = F.filter(
            "cuts", lambda cut: cut["end"] - cut["first"] >= search.min_words
        )
        return ~exists(
            passages,
            lambda cut: (cut["first"] < position + search.shingle_words)
            & (position < cut["end"]),
        )

    cuts_by_segment = new_cuts.groupBy(*_SEGMENT_KEY_COLUMNS).agg(
        collect_set(struct("source_id", "first", "end")).alias("gained")
    )
    cuts = flatten(array_compact(F.array("cuts", "gained")))
    updated = (
        pending.join(cuts_by_segment, _SEGMENT_KEY_COLUMNS, "left")
        .withColumn("cuts", cuts)
        .drop("gained")
    )
    return updated.withColumn("wanted", F.filter("wanted", is_uncut))


def search_partitions(
    segments: DataFrame, n_words: int, search: PassageSearch
) -> DataFrame:
    """Resolve all candidates and return cuts as ``doc_id``, ``text_key``, ``source_id``, ``first`` and ``end``.

    Each row of ``segments`` has its ``text_key``, its ``cuts`` so far, its ``neighbourhood`` and that neighbourhood's
    ``n_words``. The ``n_words`` argument is the approximate total word count of all segments.
    """
    group = pmod(
        xxhash64("neighbourhood", "shelf"),
        lit(max(MIN_GROUPS, n_words // WORDS_PER_GROUP)),
    )
    sized = segments.withColumn("n_shelves", ceil(col("n_words") / SHELF_WORDS)).drop(
        "n_words"
    )
    assigned = sized.withColumn(
        "shelf", pmod(xxhash64("doc_id", "origin"), "n_shelves")
    ).withColumn("group", group)
    partitioned = checkpoint_step(assigned, "shelves")

    pending = checkpoint_step(
        _search_within_partitions(
            partitioned,
            _find_cross_partition_shingles(partitioned, n_words, search),
            search,
        ),
        "seekers",
    )
    cuts = pending.select("doc_id", "text_key", inline("cuts"))
    n_searched = 1
    while not (
        pending := pending.where((size("wanted") > 0) & (col("n_shelves") > n_searched))
    ).isEmpty():
        offsets = sequence(
            lit(n_searched),
            least("n_shelves", lit(PARTITION_GROWTH_FACTOR * n_searched)) - 1,
        )
        target_partitions = transform(
            offsets, lambda offset: (col("shelf") + offset) % col("n_shelves")
        )
        queries = (
            pending.withColumn("shelf", explode(target_partitions))
            .withColumn("group", group)
            .drop("wanted")
        )
        neighbourhoods = pending.select("neighbourhood").distinct()
        sources = lookup(
            partitioned.where(col("n_shelves") > n_searched),
            neighbourhoods,
            "neighbourhood",
            "doc_id",
        )
        new_cuts = checkpoint_step(
            _search_across_partitions(sources, queries, search), "found_abroad"
        )
        n_searched = PARTITION_GROWTH_FACTOR * n_searched
        cuts = cuts.union(new_cuts.select(*cuts.columns))
        pending = pending.where(col("n_shelves") > n_searched)
        if not pending.isEmpty():
            pending = checkpoint_step(
                _merge_cross_partition_cuts(pending, new_cuts, search), "seekers"
            )
    return cuts
