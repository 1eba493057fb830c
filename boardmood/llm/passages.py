"""Removes passages that are exact or near duplicates of a passage in a document with a smaller id.

1. Summarize each text's shingles as compact windows under several hash functions.
2. Pair each window with the earliest one that has the same min-hash, so a common passage produces a star graph
   rather than all pairs.
3. Interval-join the paired windows. Where enough hash functions agree on one position in one source, the
   subsequences that start there are candidates.
4. Verify candidates against their words. Runs shared with one source are chained across short gaps and evaluated
   as a whole, and the verified spans are merged into passages.
5. The earliest window can be a chance match that masks the true source. Subsequences that were seen before under
   every hash function but are not fully removed are therefore compared exactly with all that share their min-hash.
6. It can also mask the source of a near duplicate. For start positions that have enough votes but are still not
   removed, repeat steps 3 and 4 with the other documents that share their min-hashes, until a source is found or
   none is left; see :mod:`shelves`.

A minimum-length passage that appears verbatim in an earlier document is therefore always removed. With high
probability, which other documents do not reduce, a near duplicate of that length retains none of its shared shingles,
and no remaining part of a text is a near duplicate. Texts are split on ASCII whitespace, and A-Z are lowercased.
Repeats within a single document are kept.
"""

import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    sequence,
    struct,
    substring,
    xxhash64,
)

from boardmood.llm.arrays import (
    from_list_array,
    sizes_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
    run_start_mask,
    to_binary_array,
)
from boardmood.llm.batches import Columns, map_slices, temp_column_name, whole_text
from boardmood.llm.collisions import find_key_collisions
from boardmood.llm.compact_windows import (
    find_quorum_intervals,
    merge_intervals_by_label,
)
from boardmood.llm.identity import Corpus
from boardmood.llm.joins import split_by_membership
from boardmood.llm.passage_search import (
    REPEAT_MARKER,
    PassageSearch,
    shingle_packed_words,
)
from boardmood.llm.shelves import search_partitions
from boardmood.llm.steps import keeping_only_result, checkpoint_step
from boardmood.llm.texts import hash_lowercase_words, hash_shingles
from boardmood.operators.hot_keys import lookup

STARTS_PER_BLOCK = 1024
# Each block is padded with this many words on either side, so that a segment can be evaluated in context.
MARGIN_WORDS = 50
TYPICAL_WORD_BYTES = 6
_SPANS_SCHEMA = "doc_id bigint, text_key bigint, source_id bigint, first int, end int"
_PASSAGE_LIST_TYPE = "array<struct<first_word: int, end_word: int, source_id: bigint>>"


def _hash_words_32(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = hash_lowercase_words(texts)
    return words.astype(np.uint32), offsets


def _collect_per_document(df: DataFrame, *fields: Column | str) -> DataFrame:
    """Collect rows partitioned by document into one list per document, no longer than the text's window count."""
    return df.groupBy("doc_id").agg(collect_list(struct(*fields)).alias("listed"))


def _flatten_entries(docs: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Flatten the ``listed`` column into each entry's row index, followed by one array per struct field."""
    entries, offsets = from_list_array(docs["listed"])
    return offsets_to_row_ids(offsets), *(
        field.to_numpy(zero_copy_only=False).astype(np.int64)
        for field in entries.flatten()
    )


def _emit_windows(search: PassageSearch, docs: pa.RecordBatch) -> Columns:
    """Emit every compact window. Each covers ``count`` start positions, beginning ``back`` words before its center."""
    words, offsets = _hash_words_32(docs["text"])
    tokens, offsets = hash_shingles(
        words.astype(np.uint64), offsets, search.shingle_words
    )
    key, function, doc_idx, center, first, end = search.windows(tokens, offsets)
    position_cols = {"center": center, "back": center - first, "count": end - first}
    return {
        "key": key,
        "doc_id": docs["doc_id"].to_numpy()[doc_idx],
        "function": function,
    } | position_cols


def _emit_candidates(search: PassageSearch, docs: pa.RecordBatch) -> Columns:
    """Emit the start ranges to verify against a source, and those deferred to exact matching, from paired windows.

    Deferred ranges were seen before under every hash function. They have the first function's ``key`` and no source.
    """
    (
        doc_idx,
        key,
        function,
        voter,
        first,
        end,
        source_id,
        shift,
        source_first,
        source_end,
    ) = _flatten_entries(docs)
    non_repeat_idx = np.flatnonzero(function != REPEAT_MARKER)
    seen_idx, seen_first, seen_end = find_quorum_intervals(
        doc_idx[non_repeat_idx],
        function[non_repeat_idx],
        first[non_repeat_idx],
        end[non_repeat_idx],
        search.n_hashes,
    )
    is_first_function = function[non_repeat_idx[seen_idx]] == 0
    pair_key = (doc_idx << 32) + np.unique(source_id, return_inverse=True)[1]
    overlap = np.maximum(first, source_first - shift), np.minimum(
        end, source_end - shift
    )
    vote_idx, low, high = search.voted_lines(pair_key, shift, voter, *overlap)
    entry_idx = np.append(vote_idx, non_repeat_idx[seen_idx[is_first_function]])
    is_deferred = np.arange(len(entry_idx)) >= len(vote_idx)
    return {
        "doc_id": docs["doc_id"].take(doc_idx[entry_idx]),
        "first": np.append(low, seen_first[is_first_function]),
        "end": np.append(high, seen_end[is_first_function]),
        "source_id": pa.array(source_id[entry_idx], mask=is_deferred),
        "shift": shift[entry_idx],
        "key": pa.array(key[entry_idx], mask=~is_deferred),
    }


def _emit_blocks(search: PassageSearch, docs: pa.RecordBatch) -> Columns:
    """Split each text's word hashes into overlapping blocks, so every subsequence fits in the block it starts in."""
    words, offsets = _hash_words_32(docs["text"])
    block_counts = np.maximum(
        (np.diff(offsets) - search.min_words) // STARTS_PER_BLOCK + 1, 0
    )
    doc_idx = offsets_to_row_ids(sizes_to_offsets(block_counts))
    block = concat_ranges(np.zeros_like(block_counts), block_counts)
    origin = np.maximum(block * STARTS_PER_BLOCK - MARGIN_WORDS, 0)
    sizes = (
        np.minimum(
            np.diff(offsets)[doc_idx],
            (block + 1) * STARTS_PER_BLOCK + search.min_words - 1 + MARGIN_WORDS,
        )
        - origin
    )
    packed = to_binary_array(
        words[concat_ranges(offsets[doc_idx] + origin, sizes)], sizes_to_offsets(sizes)
    )
    passthrough = {name: docs[name].take(doc_idx) for name in ("doc_id", "text_key")}
    return passthrough | {"block": block, "origin": origin, "words": packed}


def _verify_pieces(search: PassageSearch, pieces: pa.RecordBatch) -> Columns:
    tokens, offsets = shingle_packed_words(pieces["words"], search.shingle_words)
    source_tokens, _ = shingle_packed_words(
        pieces["source_words"], search.shingle_words
    )
    row, first, end, relative_shift, is_match = search.compared(
        tokens, source_tokens, offsets
    )
    origin, shift = (pieces[name].to_numpy()[row] for name in ("first", "shift"))
    run_cols = {
        "first": origin + first,
        "end": origin + end,
        "shift": shift + relative_shift,
        "is_match": is_match,
    }
    return {
        name: pieces[name].take(row) for name in ("doc_id", "text_key", "source_id")
    } | run_cols


def _evaluate_pairs(search: PassageSearch, pairs: pa.RecordBatch) -> Columns:
    *runs, is_match = _flatten_entries(pairs)
    row, first, end = search.judged(*runs, is_match > 0)
    return {
        name: pairs[name].take(row) for name in ("doc_id", "text_key", "source_id")
    } | {"first": first, "end": end}


def _emit_content_hashes(search: PassageSearch, pieces: pa.RecordBatch) -> Columns:
    """Emit each subsequence's content hash and span, merging consecutive equal ones caused by a repeated word."""
    hashes, offsets = shingle_packed_words(pieces["words"], search.min_words)
    piece_idx = offsets_to_row_ids(offsets)
    first = concat_ranges(pieces["first"].to_numpy(), np.diff(offsets))
    is_run_start = run_start_mask(piece_idx, hashes)
    passthrough = {
        name: pieces[name].take(piece_idx[is_run_start])
        for name in ("doc_id", "text_key", "is_wanted")
    }
    span_cols = {
        "first": first[is_run_start],
        "end": first[np.roll(is_run_start, -1)] + search.min_words,
    }
    return passthrough | span_cols | {"content": hashes[is_run_start].view(np.int64)}


def _emit_quorum_starts(search: PassageSearch, docs: pa.RecordBatch) -> Columns:
    doc_idx, label, voter, first, end = _flatten_entries(docs)
    vote_idx, first, end = find_quorum_intervals(
        doc_idx, voter, first, end, search.min_votes
    )
    merged_idx, first, end = merge_intervals_by_label(
        doc_idx[vote_idx], label[vote_idx], first, end
    )
    entry_idx = vote_idx[merged_idx]
    return {
        "doc_id": docs["doc_id"].take(doc_idx[entry_idx]),
        "label": label[entry_idx],
        "first": first,
        "end": end,
    }


def _find_shared_windows(corpus: Corpus, search: PassageSearch) -> DataFrame:
    estimated_windows = (
        corpus.n_bytes // TYPICAL_WORD_BYTES * 2 * search.n_hashes // (search.width + 1)
    )
    payload_dtypes = {"center": "i4", "back": "i2", "count": "i4", "function": "i1"}
    collisions = find_key_collisions(
        corpus.texts,
        partial(_emit_windows, search),
        estimated_windows,
        **payload_dtypes,
    )
    first = col("center") - col("back")
    voter = expr(f"if(function = {REPEAT_MARKER}, key, center)")
    return checkpoint_step(collisions, "shared_windows").withColumns(
        {"first": first, "end": first + col("count"), "voter": voter}
    )


def _find_candidates(windows: DataFrame, search: PassageSearch) -> DataFrame:
    earliest = windows.filter("leads").select("key", "doc_id", "center", "first", "end")
    sources = earliest.toDF(
        "key", "source_id", "source_center", "source_first", "source_end"
    )
    paired = lookup(windows.filter(~col("leads")), sources, "key", "doc_id").filter(
        "doc_id > source_id"
    )
    shift = (col("source_center") - col("center")).alias("shift")
    fields = (
        "key",
        "function",
        "voter",
        "first",
        "end",
        "source_id",
        shift,
        "source_first",
        "source_end",
    )
    by_doc = _collect_per_document(paired.repartition("doc_id"), *fields)
    schema = (
        "doc_id bigint, first int, end int, source_id bigint, shift int, key bigint"
    )
    return checkpoint_step(
        map_slices(by_doc, partial(_emit_candidates, search), schema),
        "passage_candidates",
    )


def _block_key(id_col: str) -> Column:
    return struct(col(id_col).alias("id"), col("block"))


def _build_word_blocks(
    corpus: Corpus, ids: DataFrame, search: PassageSearch
) -> DataFrame:
    texts = split_by_membership(corpus.texts, col("doc_id"), ids)[0].withColumn(
        "text_key", xxhash64("text")
    )
    schema = "doc_id bigint, text_key bigint, block int, origin int, words binary"
    blocks = checkpoint_step(
        map_slices(texts, partial(_emit_blocks, search), schema), "word_blocks"
    )
    return blocks.select(
        _block_key("doc_id").alias("place"), "text_key", "origin", "words"
    )


def _split_at_block_boundaries(
    starts: DataFrame, id_col: str, shift: Column, key_col: str
) -> DataFrame:
    """Split start ranges so each, once shifted, is in one block of document ``id_col``; add its key as ``key_col``."""
    first_block, last_block = (
        (bound + shift) / STARTS_PER_BLOCK for bound in (col("first"), col("end") - 1)
    )
    origin = col("block") * STARTS_PER_BLOCK - shift
    clipped_bounds = {
        "first": greatest("first", origin),
        "end": least("end", origin + STARTS_PER_BLOCK),
    }
    pieces = starts.withColumn(
        "block", explode(sequence(first_block.cast("int"), last_block.cast("int")))
    )
    return pieces.withColumns(clipped_bounds | {key_col: _block_key(id_col)}).drop(
        "block"
    )


def _slice_block_words(first: Column, end: Column) -> Column:
    """Slice a block to the word positions ``[first, end)`` of its text."""
    return substring("words", 4 * (first - col("origin")) + 1, 4 * (end - first))


def _slice_covered_words(shift: Column, search: PassageSearch) -> Column:
    """Slice a block to the words covered by the subsequences in a start range."""
    return _slice_block_words(
        col("first") + shift, col("end") + shift + search.min_words - 1
    )


def _with_words(
    starts: DataFrame, blocks: DataFrame, search: PassageSearch
) -> DataFrame:
    pieces = _split_at_block_boundaries(starts, "doc_id", lit(0), "place").join(
        blocks, "place"
    )
    return pieces.withColumn("words", _slice_covered_words(lit(0), search)).drop(
        "place", "origin"
    )


def _verify_candidates(
    candidates: DataFrame, blocks: DataFrame, search: PassageSearch
) -> DataFrame:
    block_aligned = _split_at_block_boundaries(
        candidates, "source_id", col("shift"), "place"
    )
    with_source = lookup(block_aligned, blocks.drop("text_key"), "place", "doc_id")
    with_source = with_source.select(
        *candidates.columns,
        _slice_covered_words(col("shift"), search).alias("source_words"),
    )
    min_length = least(length("words"), length("source_words"))
    truncated_cols = {
        name: substring(name, 1, min_length) for name in ("words", "source_words")
    }
    pieces = _with_words(with_source, blocks, search).withColumns(truncated_cols)
    runs = map_slices(
        pieces,
        partial(_verify_pieces, search),
        f"{_SPANS_SCHEMA}, shift int, is_match boolean",
    )
    run_list = collect_list(struct("first", "end", "shift", "is_match")).alias("listed")
    return map_slices(
        runs.groupBy("doc_id", "text_key", "source_id").agg(run_list),
        partial(_evaluate_pairs, search),
        _SPANS_SCHEMA,
    )


def _find_exact_matches(
    queries: DataFrame, peers: DataFrame, blocks: DataFrame, search: PassageSearch
) -> DataFrame:
    """Return the query subsequences that appear verbatim in an earlier document's windows with the same key."""
    source_windows = lookup(
        peers, queries.select("key").distinct(), "key", "doc_id"
    ).withColumn("is_wanted", lit(False))
    starts = source_windows.unionByName(
        queries.select(*peers.columns, lit(True).alias("is_wanted"))
    ).drop("key")
    schema = "doc_id bigint, text_key bigint, is_wanted boolean, first int, end int, content bigint"
    pieces = _with_words(starts, blocks, search)
    content_hashes = checkpoint_step(
        map_slices(pieces, partial(_emit_content_hashes, search), schema),
        "passage_contents",
    )
    earliest = (
        content_hashes.filter("NOT is_wanted")
        .groupBy("content")
        .agg(F.min("doc_id").alias("source_id"))
    )
    matches = lookup(content_hashes.filter("is_wanted"), earliest, "content", "doc_id")
    return matches.filter("doc_id > source_id").select(
        "doc_id", "text_key", "source_id", "first", "end"
    )


def _merge_spans(spans: DataFrame, min_words: int) -> DataFrame:
    """Merge overlapping or adjacent spans, keeping those of at least ``min_words``, each with its earliest source."""
    span_window = Window.partitionBy("doc_id").orderBy("first", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_ids = spans.withColumn("gap", col("first") > prev_max_end).withColumn(
        "run", count_if("gap").over(span_window)
    )
    merged = with_run_ids.groupBy("doc_id", "text_key", "run").agg(
        F.min("source_id").alias("source_id"),
        F.min("first").alias("first"),
        F.max("end").alias("end"),
    )
    return checkpoint_step(
        merged.filter(col("end") - col("first") >= min_words).drop("run"), "passages"
    )


def _filter_uncovered_starts(
    starts: DataFrame, passages: DataFrame, search: PassageSearch
) -> DataFrame:
    removed_spans = passages.select("doc_id", "first", "end").toDF(
        "cut_id", "cut_first", "cut_end"
    )
    is_covered = expr(
        f"doc_id = cut_id AND cut_first <= first AND cut_end >= `end` + {search.min_words - 1}"
    )
    return starts.join(removed_spans, is_covered, "left_anti")


def _find_quorum_starts(
    windows: DataFrame, label_col: str, search: PassageSearch
) -> DataFrame:
    """Return the start ranges per document and ``label_col`` value, counting votes over all the document's windows."""
    by_doc = _collect_per_document(windows, label_col, "voter", "first", "end")
    schema = "doc_id bigint, label bigint, first int, end int"
    return map_slices(
        by_doc, partial(_emit_quorum_starts, search), schema
    ).withColumnRenamed("label", label_col)


def _segment_size(search: PassageSearch) -> Column:
    return col("end") - col("first") + search.min_words + 2 * MARGIN_WORDS


def _find_unresolved_starts(
    windows: DataFrame, passages: DataFrame, search: PassageSearch
) -> DataFrame:
    """Return unremoved start ranges that have enough votes, plus any document's ranges sharing enough keys with them.

    Results are grouped by block and by ``neighbourhood``, the block in which their key was first seen, and include the
    neighbourhood's ``n_words``. Neighbourhoods with only two members are skipped, since those were already compared.
    """
    later_windows = windows.filter("NOT leads").repartition("doc_id")
    keys = (
        _find_quorum_starts(
            _filter_uncovered_starts(later_windows, passages, search), "key", search
        )
        .select("key")
        .distinct()
    )
    first_seen_block = xxhash64(
        "doc_id", floor(col("center") / STARTS_PER_BLOCK)
    ).alias("neighbourhood")
    unresolved_keys = checkpoint_step(
        windows.filter("leads").select("key", first_seen_block).join(keys, "key"),
        "doubtful_keys",
    )
    peers = _find_quorum_starts(
        lookup(windows, unresolved_keys, "key", "doc_id").repartition("doc_id"),
        "neighbourhood",
        search,
    )
    by_block = _split_at_block_boundaries(peers, "doc_id", lit(0), "place").groupBy(
        "neighbourhood", "place"
    )
    starts = checkpoint_step(
        by_block.agg(F.min("first").alias("first"), F.max("end").alias("end")),
        "voted_starts",
    )
    n_words = F.sum(_segment_size(search)).alias("n_words")
    eligible_groups = (
        starts.groupBy("neighbourhood")
        .agg(n_words, count("*").alias("n"))
        .filter("n > 2")
        .drop("n")
    )
    return checkpoint_step(
        lookup(starts, eligible_groups, "neighbourhood", "place"), "doubtful_starts"
    )


def _build_segments(
    starts: DataFrame, corpus: Corpus, passages: DataFrame, search: PassageSearch
) -> DataFrame:
    """Return the words and removed spans around each start range. Identical texts are deduplicated to the earliest."""
    blocks = _build_word_blocks(corpus, starts.select("place.id"), search)
    canonical_blocks = (
        blocks.groupBy("text_key", "place.block")
        .agg(F.min("place").alias("place"))
        .select("place")
    )
    padded_bounds = {
        "first": greatest(col("first") - MARGIN_WORDS - search.min_words, lit(0)),
        "end": col("end") + MARGIN_WORDS,
    }
    removed_spans = passages.withColumn(
        "cut", struct("source_id", "first", "end")
    ).withColumns(padded_bounds)
    block_spans = _split_at_block_boundaries(removed_spans, "doc_id", lit(0), "place")
    spans_by_block = block_spans.groupBy("place").agg(collect_list("cut").alias("cuts"))
    origin = greatest(col("first") - MARGIN_WORDS, lit(0))
    words = _slice_block_words(origin, col("end") + search.min_words - 1 + MARGIN_WORDS)
    joined = (
        starts.join(canonical_blocks, "place")
        .join(blocks, "place")
        .join(spans_by_block, "place", "left")
    )
    segment_cols = (
        col("place.id").alias("doc_id"),
        "text_key",
        origin.alias("origin"),
        words.alias("words"),
    )
    return joined.select("neighbourhood", "n_words", *segment_cols, "cuts")


@keeping_only_result
def find_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Return each duplicate passage's ``doc_id``, word span ``[first, end)`` and the earliest ``source_id`` found.

    ``text_key`` is the ``xxhash64`` of the text that the positions refer to. Rows with a null id are ignored, and among
    rows that share an id only the text that sorts last is used.
    """
    corpus = Corpus.of(docs)
    windows = _find_shared_windows(corpus, search)
    all_candidates = _find_candidates(windows, search)
    candidates = all_candidates.filter("key IS NULL").drop("key")
    deferred = all_candidates.filter("key IS NOT NULL")
    first_function_windows = windows.filter("function = 0").select(
        "key", "doc_id", "first", "end"
    )
    peers = checkpoint_step(
        lookup(
            first_function_windows, deferred.select("key").distinct(), "key", "doc_id"
        ),
        "peer_windows",
    )
    required_ids = candidates.select(explode(array("doc_id", "source_id"))).union(
        peers.select("doc_id")
    )
    blocks = _build_word_blocks(corpus, required_ids, search)
    passages = _merge_spans(
        _verify_candidates(candidates, blocks, search), search.min_words
    )

    uncovered = checkpoint_step(
        _filter_uncovered_starts(deferred, passages, search), "uncovered_starts"
    )
    if not uncovered.isEmpty():
        passages = _merge_spans(
            passages.union(_find_exact_matches(uncovered, peers, blocks, search)),
            search.min_words,
        )
    unresolved = _find_unresolved_starts(windows, passages, search)
    if not (n_words := unresolved.select(F.sum(_segment_size(search))).first()[0]):
        return passages
    extra_spans = search_partitions(
        _build_segments(unresolved, corpus, passages, search), n_words, search
    )
    return _merge_spans(passages.union(extra_spans), search.min_words)


def remove_word_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """Remove sorted word spans from ``text``. Of the two separators around a span, prefer one with a line break."""
    parts = re.split(r"([^\x20\x09-\x0D]+)", text)
    for first, end in reversed(spans):
        separators = parts[2 * first], parts[2 * end]
        at_edge = first == 0 or 2 * end == len(parts) - 1
        parts[2 * first : 2 * end + 1] = [
            "" if at_edge else max(separators, key=lambda sep: sep.count("\n"))
        ]
    return "".join(parts)


def remove_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch(), report: str = "passages"
) -> DataFrame:
    """Remove the passages found by :func:`find_passages` from ``text``, and list them in the ``report`` column.

    Every row is returned. A text with nothing to remove, including a null or short one, is unchanged and gets an empty
    list; a fully duplicated text becomes empty. Duplicate rows are edited identically.
    """
    passage_struct = struct(
        col("first").alias("first_word"), col("end").alias("end_word"), "source_id"
    )
    doc_id_col = temp_column_name()
    text_key_col = temp_column_name()
    spans_col = temp_column_name()
    passages = find_passages(docs, search)
    spans_by_text = passages.groupBy("doc_id", "text_key").agg(
        array_sort(collect_list(passage_struct))
    )

    @arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        spans = (
            [(span["first_word"], span["end_word"]) for span in row or ()]
            for row in span_lists.to_pylist()
        )
        return pa.array(
            [
                remove_word_spans(text.as_py(), text_spans) if text_spans else text
                for text, text_spans in zip(texts, spans)
            ],
            texts.type,
        )

    affected, unaffected = split_by_membership(
        docs, col("doc_id"), passages.select("doc_id")
    )
    join_condition = (col("doc_id") == col(doc_id_col)) & (
        xxhash64(whole_text()) == col(text_key_col)
    )
    joined = affected.join(
        spans_by_text.toDF(doc_id_col, text_key_col, spans_col), join_condition, "left"
    ).drop(doc_id_col, text_key_col)
    # Mark the UDF nondeterministic, or a later filter on the text would make Spark run it twice, in a second worker.
    cleaned = joined.withColumn(
        "text", remove_spans_udf.asNondeterministic()("text", spans_col)
    )
    all_rows = cleaned.unionByName(unaffected, allowMissingColumns=True)
    return all_rows.withColumn(
        report, coalesce(spans_col, array().cast(_PASSAGE_LIST_TYPE))
    ).drop(spans_col)
