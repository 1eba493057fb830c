"""Detect documents that contain a large part of a benchmark item, even if its passages are reordered.

A seed is ``min_match`` consecutive words, or all the words of a shorter item. A single pass over the corpus keeps only
the spans whose seeds pass a Bloom filter of the benchmark's seeds, since tiles cannot occur elsewhere. Those seeds are
joined to each item's rarest seeds, at least one of which is required for a match, so common phrases do not generate
candidates. Each candidate document-item pair is compared with greedy string tiling, and coverage is the fraction of
the item's words that fall in tiles. Matching never shuffles the document texts, and the benchmark can be any size: a
more saturated filter only yields more false positives.

Words are runs of letters, marks and digits in any script, lowercased and NFKD-normalized, so matching ignores case,
spacing, punctuation and typography. In scripts written without spaces, each character is treated as a word.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from boardmood.llm.arrays import (
    count_interval_coverage,
    sizes_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
    to_list_array,
)
from boardmood.llm.batches import (
    Columns,
    map_slices,
    temp_column_name,
    whole_text,
    with_computed_columns,
)
from boardmood.llm.joins import split_by_membership
from boardmood.llm.steps import collect_bitmap, keeping_only_result, checkpoint_step
from boardmood.llm.texts import (
    CONTINUATION_BYTES,
    DIGITS,
    LEAD_BYTES,
    LOWER_CASE,
    Texts,
    complement_bytes,
    hash_shingles,
)
from boardmood.llm.tiling import greedy_string_tiling
from boardmood.operators.hot_keys import lookup

FILTER_BITS = 26
# In order: invisible characters (the soft hyphen and zero-width joiners); other non-ASCII word separators, including
# the apostrophe that Unicode classifies as a letter; and scripts written without spaces.
_INVISIBLE_CHAR_PATTERN = r"[\x{AD}\x{200C}\x{200D}\x{2060}\x{FEFF}]"
_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]|\x{2BC}"
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_ROW_KEY_TYPE = "struct<id: bigint, text_key: bigint>"
_TILES_TYPE = "array<struct<item_word: int, doc_word: int, n_words: int>>"


@dataclass(frozen=True)
class ContaminationRule:
    """A document matches an item if tiles of at least ``min_match`` words cover ``percent`` of the item's words.

    The tiles must also cover ``min_words`` words, or all of a shorter item, so a single common phrase is not enough.
    """

    min_match: int = 4
    percent: int = 50
    min_words: int = 10

    def __post_init__(self):
        if self.min_match < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A tile needs a word, and the percentage must be from 1 to 100."
            )

    def needed(self, item_words: Column) -> Column:
        """Return the minimum number of an item's words that must be covered."""
        return greatest(
            ceil(item_words * self.percent / 100),
            least(item_words, lit(self.min_words)),
        )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    normalized = pc.utf8_lower(pc.utf8_normalize(texts, "NFKD"))
    for pattern, replacement in (
        (_INVISIBLE_CHAR_PATTERN, ""),
        (_SEPARATOR_PATTERN, " "),
        (_UNSPACED_SCRIPT_PATTERN, r" \0 "),
    ):
        normalized = pc.replace_substring_regex(normalized, pattern, replacement)
    batch = Texts.of(normalized)
    words = batch.split(
        complement_bytes(LOWER_CASE + DIGITS + LEAD_BYTES + CONTINUATION_BYTES)
    )
    return batch.hashes(words), words.offsets


def _row_key(id_column: str) -> Column:
    """Build a composite key from the id and text hash, so null and duplicate ids are handled safely."""
    return struct(
        col(id_column).cast("bigint").alias("id"), xxhash64("text").alias("text_key")
    )


def _tokenize_benchmark(benchmark: DataFrame, min_match: int) -> DataFrame:
    def tokenize(texts: pa.Array) -> Columns:
        words, offsets = _hash_words(texts)
        seeds, seed_offsets = hash_shingles(words, offsets, min_match, keep_short=True)
        return {
            "item_words": to_list_array(words.view("i8"), offsets),
            "seeds": to_list_array(seeds.view("i8"), seed_offsets),
        }

    distinct_items = benchmark.select(
        _row_key("item_id").alias("item"), "text"
    ).distinct()
    return with_computed_columns(
        distinct_items,
        whole_text(),
        tokenize,
        "item_words array<bigint>, seeds array<bigint>",
    ).drop("text")


def _extract_candidate_spans(
    docs: DataFrame, items: DataFrame, min_match: int
) -> DataFrame:
    """Return the ``seeds`` that pass the Bloom filter, with their ``words`` and positions, for each document with any."""
    mask = (1 << FILTER_BITS) - 1
    probes = array(
        *(
            shiftrightunsigned("seed", shift).bitwiseAND(mask)
            for shift in (0, FILTER_BITS)
        )
    )
    bitmap = collect_bitmap(
        items.select(explode("seeds").alias("seed")),
        explode(probes),
        1 << FILTER_BITS - 3,
    )
    item_sizes = (
        items.select(least(F.size("item_words"), lit(min_match))).distinct().collect()
    )
    seed_sizes = sorted({size for (size,) in item_sizes if size} | {min_match})
    broadcast_bitmap = docs.sparkSession.sparkContext.broadcast(bitmap)

    def filter_seeds(
        words: np.ndarray, offsets: np.ndarray, size: int
    ) -> tuple[np.ndarray, ...]:
        seeds, seed_offsets = hash_shingles(words, offsets, size)
        starts = concat_ranges(offsets[:-1], np.diff(seed_offsets))
        for shift in (0, FILTER_BITS):
            bit = (seeds >> shift & mask).view(np.int64)
            passed = np.flatnonzero(broadcast_bitmap.value[bit >> 3] >> (bit & 7) & 1)
            seeds, starts = seeds[passed], starts[passed]
        return seeds, starts, starts + size

    def extract_spans(batch: pa.RecordBatch) -> Columns:
        words, offsets = _hash_words(batch["text"])
        seeds, starts, ends = map(
            np.concatenate,
            zip(*(filter_seeds(words, offsets, size) for size in seed_sizes)),
        )
        positions = np.flatnonzero(count_interval_coverage(starts, ends, len(words)))
        order = np.argsort(starts, kind="stable")
        seeds = seeds[order]
        n_seeds = np.diff(np.searchsorted(starts[order], offsets))
        matched_rows = np.flatnonzero(n_seeds)
        doc_offsets = sizes_to_offsets(
            np.diff(np.searchsorted(positions, offsets))[matched_rows]
        )
        return {
            "doc": batch["doc"].take(matched_rows),
            "seeds": to_list_array(
                seeds.view(np.int64), sizes_to_offsets(n_seeds[matched_rows])
            ),
            "words": to_list_array(words[positions].view(np.int64), doc_offsets),
            "places": to_list_array(
                (
                    positions - offsets[matched_rows][offsets_to_row_ids(doc_offsets)]
                ).astype(np.int32),
                doc_offsets,
            ),
        }

    schema = f"doc {_ROW_KEY_TYPE}, seeds array<bigint>, words array<bigint>, places array<int>"
    texts = docs.select(_row_key("doc_id").alias("doc"), whole_text().alias("text"))
    return map_slices(texts, extract_spans, schema).distinct()


def _select_rarest_seeds(
    items: DataFrame, doc_seeds: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return each ``item`` with its rarest ``seed`` values, chosen so the rest cannot reach the required coverage."""

    def select_seeds(batch: pa.RecordBatch) -> Columns:
        selected = []
        for seeds, min_covered in zip(
            batch["seeds"].to_pylist(), batch["needed"].to_pylist()
        ):
            covered = set()
            while seeds:
                covered.update(
                    range(seeds[-1]["place"], seeds[-1]["place"] + rule.min_match)
                )
                if len(covered) >= min_covered:
                    break
                seeds.pop()
            selected.append(sorted({entry["seed"] for entry in seeds}))
        return {"item": batch["item"], "seeds": selected}

    min_covered = rule.needed(F.size("item_words").cast("bigint")).alias("needed")
    item_seeds = items.select(
        "item", min_covered, posexplode("seeds").alias("place", "seed")
    )
    seed_counts = lookup(item_seeds, doc_seeds.groupBy("seed").count(), "seed", "item")
    rarest_first = sort_array(collect_list(struct("count", "seed", "place"))).alias(
        "seeds"
    )
    selected = map_slices(
        seed_counts.groupBy("item", "needed").agg(rarest_first),
        select_seeds,
        f"item {_ROW_KEY_TYPE}, seeds array<bigint>",
    )
    return checkpoint_step(
        selected.select("item", explode("seeds").alias("seed")), "telling_seeds"
    )


def _compute_tiles(pairs: DataFrame, min_match: int) -> DataFrame:
    def tile_batch(batch: pa.RecordBatch) -> Columns:
        tiles_per_pair = []
        for item_words, words, positions in zip(
            *(batch[name].to_pylist() for name in ("item_words", "words", "places"))
        ):
            vocabulary, doc_words, doc_positions = set(item_words), [], []
            for word, position in zip(words, positions):
                if word in vocabulary:
                    gap = (
                        [None]
                        if doc_positions and doc_positions[-1] != position - 1
                        else []
                    )
                    doc_words += [*gap, word]
                    doc_positions += [*gap, position]
            tiles = greedy_string_tiling(
                item_words, doc_words, min(min_match, len(item_words))
            )
            tiles_per_pair.append(
                [
                    (item_start, doc_positions[doc_start], size)
                    for item_start, doc_start, size in tiles
                ]
            )
        return {
            "doc": batch["doc"],
            "item": batch["item"],
            "n_words": batch["item_words"].value_lengths(),
            "tiles": tiles_per_pair,
        }

    return map_slices(
        pairs,
        tile_batch,
        f"doc {_ROW_KEY_TYPE}, item {_ROW_KEY_TYPE}, n_words bigint, tiles {_TILES_TYPE}",
    )


@keeping_only_result
def _matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    items = checkpoint_step(
        _tokenize_benchmark(benchmark, rule.min_match), "benchmark_items"
    )
    spans = checkpoint_step(
        _extract_candidate_spans(docs, items, rule.min_match), "benchmark_stretches"
    )
    doc_seeds = spans.select("doc", explode(array_distinct("seeds")).alias("seed"))
    seed_matches = lookup(
        doc_seeds, _select_rarest_seeds(items, doc_seeds, rule), "seed", "doc"
    )
    candidates = checkpoint_step(
        seed_matches.select("doc", "item").distinct(), "benchmark_pairs"
    )
    pairs = lookup(candidates, items.drop("seeds"), "item", "doc").join(
        spans.drop("seeds"), "doc"
    )
    n_covered = aggregate(
        "tiles.n_words", lit(0).cast("bigint"), lambda total, size: total + size
    )
    matches = _compute_tiles(pairs, rule.min_match).filter(
        n_covered >= rule.needed(col("n_words"))
    )
    coverage = (n_covered / col("n_words")).alias("coverage")
    return matches.select("doc", col("item.id").alias("item_id"), coverage, "tiles")


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` for each match between a document and a benchmark item.

    The benchmark needs ``item_id`` and ``text``; other columns are ignored. Duplicate rows in either table count once,
    and null ids are preserved. Null or empty texts never match. An item with fewer than ``min_words`` words matches
    wherever it occurs in full, however short it is, so include answers with their questions.
    """
    return _matches(docs, benchmark, rule).select(
        col("doc.id").alias("doc_id"), "item_id", "coverage", "tiles"
    )


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Add a ``contaminated`` flag, plus the ``item_id`` and ``coverage`` of the matching item with the highest coverage.

    Ties are broken by the smallest id. Clean documents get a null ``item_id`` and a coverage of 0.
    """
    key_col = temp_column_name()
    best_col = temp_column_name()
    sort_key = struct((-col("coverage")).alias("negated"), "item_id")
    best_matches = (
        _matches(docs, benchmark, rule)
        .groupBy(col("doc").alias(key_col))
        .agg(F.min(sort_key).alias(best_col))
    )
    output_cols = {
        "contaminated": col(best_col).isNotNull(),
        "item_id": col(best_col)["item_id"],
        "coverage": coalesce(-col(best_col)["negated"], lit(0.0)),
    }
    return (
        docs.withColumn(key_col, _row_key("doc_id"))
        .join(best_matches, key_col, "left")
        .withColumns(output_cols)
        .drop(key_col, best_col)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows whose text matches a benchmark item, leaving the others unchanged."""
    return split_by_membership(
        docs, _row_key("doc_id"), _matches(docs, benchmark, rule).select("doc")
    )[1]
