"""Clusters near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Compute a SetSketch for every text. Identical sets collapse into one equivalence class, regardless of copy count.
2. Assign classes whose sketches agree on a band of registers to the same LSH bucket.
3. Pair each bucket member with the bucket's hub only. Estimate the pair's similarity from the two sketches by
   likelihood, then verify plausible pairs on the full sets.
4. The only unresolved pairs are now members that are still in different components. Among those members, prefix
   filtering (Xiao et al. 2008) finds every pair that can reach the threshold, and those are estimated and verified
   too. Buckets are never truncated, and members that are already connected are never compared.

There are no false positives. A pair is missed only if its sketches share no band: 3 in a million at similarity 0.8.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    max_by,
    min_by,
    row_number,
    struct,
)

from boardmood.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary_array,
    mix64,
    sizes_to_offsets,
    offsets_to_row_ids,
    row_sums,
    run_start_mask,
    to_binary_array,
)
from boardmood.llm.batches import Columns, map_slices
from boardmood.llm.collisions import find_key_collisions
from boardmood.llm.components import connected_components
from boardmood.llm.identity import Corpus
from boardmood.llm.joins import split_by_membership
from boardmood.llm.set_sketch import (
    NUM_REGISTERS,
    compute_band_keys,
    choose_band_width,
    estimate_jaccard,
    sketch_sets,
)
from boardmood.llm.steps import keeping_only_result, checkpoint_step
from boardmood.llm.texts import hash_lowercase_words, hash_shingles
from boardmood.operators.hot_keys import lookup

# Pairs estimated up to this far below the threshold are still verified: over six standard errors at 0.8.
ESTIMATE_MARGIN = 0.2


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are near duplicates if the Jaccard similarity of their shingle sets is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the percentage must be from 1 to 100."
            )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text, and their offsets."""
        hashes, offsets = hash_shingles(
            *hash_lowercase_words(texts), self.shingle_words, keep_short=True
        )
        for row_hashes in np.split(hashes, offsets[1:-1]):
            row_hashes.sort()
        is_distinct = run_start_mask(hashes, offsets_to_row_ids(offsets))
        return hashes[is_distinct], sizes_to_offsets(row_sums(is_distinct, offsets))

    def sketch(self, docs: pa.RecordBatch) -> Columns:
        """Compute each document's shingle count, a 128-bit digest of its shingle set, and its sketch registers."""
        hashes, offsets = self.sets(docs["text"])
        digest_halves = np.column_stack(
            [
                row_sums(values, offsets, np.uint64)
                for values in (hashes, mix64(hashes + GOLDEN_RATIO_64))
            ]
        )
        row_offsets = np.arange(len(docs) + 1)
        return {
            "doc_id": docs["doc_id"],
            "n_shingles": np.diff(offsets),
            "digest": to_binary_array(digest_halves.ravel(), 2 * row_offsets),
            "registers": to_binary_array(
                sketch_sets(hashes, offsets).ravel(), NUM_REGISTERS * row_offsets
            ),
        }

    def estimate(self, pairs: pa.RecordBatch) -> Columns:
        """Return the pairs that could reach the threshold, given their set sizes and estimated similarity."""
        sizes = pairs["n_shingles"].to_numpy(), pairs["other_n_shingles"].to_numpy()
        estimates = estimate_jaccard(
            _unpack_registers(pairs["registers"]),
            _unpack_registers(pairs["other_registers"]),
            *sizes,
        )
        passes_size_filter = 100 * np.minimum(*sizes) >= self.percent * np.maximum(
            *sizes
        )
        return _filter_pairs(
            pairs,
            passes_size_filter & (estimates >= self.percent / 100 - ESTIMATE_MARGIN),
        )

    def verify(self, pairs: pa.RecordBatch) -> Columns:
        """Return the pairs whose exact Jaccard similarity reaches the threshold."""
        is_match = []
        shingle_sets = (
            np.split(hashes, offsets[1:-1])
            for hashes, offsets in map(self.sets, pairs.columns[2:])
        )
        for left, right in zip(*shingle_sets):
            n_shared = np.count_nonzero(
                right.take(np.searchsorted(right, left), mode="clip") == left
            )
            is_match.append(
                100 * n_shared >= self.percent * (len(left) + len(right) - n_shared)
            )
        return _filter_pairs(pairs, np.array(is_match))


def _unpack_registers(packed: pa.Array) -> np.ndarray:
    return from_binary_array(packed, np.uint16)[0].reshape(-1, NUM_REGISTERS)


def _filter_pairs(pairs: pa.RecordBatch, mask: np.ndarray) -> Columns:
    return {name: pairs[name].filter(mask) for name in ("doc_id", "other_id")}


def _join_both_sides(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """Return both ids, the table's columns for ``doc_id``, then its columns for ``other_id`` prefixed ``other_``."""
    value_cols = table.columns[1:]
    other_cols = [f"other_{name}" for name in value_cols]
    with_doc_values = lookup(pairs, table, "doc_id", "other_id")
    joined = lookup(
        with_doc_values,
        table.toDF("other_id", *other_cols),
        "other_id",
        "doc_id",
        like=pairs,
    )
    return joined.select("doc_id", "other_id", *value_cols, *other_cols)


def _verify_candidate_pairs(
    pairs: DataFrame, classes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs that reach the threshold. Texts are joined only to pairs that pass the estimate."""
    schema = "doc_id bigint, other_id bigint"
    pairs = checkpoint_step(
        pairs.select("doc_id", "other_id").distinct(), "candidate_pairs"
    )
    if pairs.isEmpty():
        return pairs
    with_sketches = _join_both_sides(
        pairs, classes.select("doc_id", "n_shingles", "registers")
    )
    plausible_pairs = checkpoint_step(
        map_slices(with_sketches, similarity.estimate, schema), "plausible_pairs"
    )
    return checkpoint_step(
        map_slices(_join_both_sides(plausible_pairs, texts), similarity.verify, schema),
        "links",
    )


def _build_star_edges(
    classes: DataFrame, n_docs: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return a ``(key, doc_id, other_id)`` edge from every non-hub member of an LSH bucket to that bucket's hub.

    The hub is the member with the most collisions across all buckets, which among edited copies is the least edited.
    """
    band_width = choose_band_width(similarity.percent / 100)

    def emit_band_keys(batch: pa.RecordBatch) -> Columns:
        keys = compute_band_keys(_unpack_registers(batch["registers"]), band_width)
        return {
            "key": keys.ravel(),
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), keys.shape[1]),
        }

    members = checkpoint_step(
        find_key_collisions(
            classes.select("doc_id", "registers"),
            emit_band_keys,
            n_docs * NUM_REGISTERS // band_width,
        ),
        "buckets",
    )
    with_bucket_sizes = lookup(members, members.groupBy("key").count(), "key", "doc_id")
    with_collision_counts = with_bucket_sizes.withColumn(
        "mates", F.sum("count").over(Window.partitionBy("doc_id"))
    )
    hubs = with_collision_counts.groupBy("key").agg(
        min_by("doc_id", struct(-col("mates"), "doc_id")).alias("other_id")
    )
    star_edges = lookup(members, hubs, "key", "doc_id").filter(
        col("doc_id") != col("other_id")
    )
    return checkpoint_step(star_edges.select("key", "doc_id", "other_id"), "spokes")


def _find_unresolved_members(star_edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return the non-hub members, with their component ids, of buckets where they span multiple components."""
    with_components = star_edges.join(components, "doc_id", "left").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )
    mixed_buckets = (
        with_components.groupBy("key")
        .agg((F.min("component_id") < F.max("component_id")).alias("mixed"))
        .filter("mixed")
    )
    return (
        lookup(with_components, mixed_buckets, "key", "doc_id", like=star_edges)
        .select("doc_id", "component_id")
        .distinct()
    )


def _select_prefix_shingles(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each member's prefix: the shingles that could be the rarest one it shares with a near duplicate.

    ``rest`` counts the member's shingles that are at least as frequent, an upper bound on such a pair's overlap.
    """

    def explode_shingles(docs: pa.RecordBatch) -> Columns:
        hashes, offsets = similarity.sets(docs["text"])
        row_ids = offsets_to_row_ids(offsets)
        passthrough = {
            name: docs[name].take(row_ids) for name in ("doc_id", "component_id")
        }
        return passthrough | {
            "size": np.diff(offsets)[row_ids],
            "shingle": hashes.view(np.int64),
        }

    schema = "shingle bigint, doc_id bigint, component_id bigint, size int"
    member_shingles = checkpoint_step(
        map_slices(members, explode_shingles, schema), "member_shingles"
    )
    shared_shingles = (
        member_shingles.groupBy("shingle").count().filter(col("count") > 1)
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
    ranked = lookup(member_shingles, shared_shingles, "shingle", "doc_id").withColumn(
        "rest", row_number().over(frequency_window)
    )
    upcast = ranked.withColumns(
        {name: col(name).cast("bigint") for name in ("size", "rest")}
    )
    return upcast.filter(100 * col("rest") >= similarity.percent * col("size")).drop(
        "count"
    )


def _find_remaining_pairs(prefixes: DataFrame, percent: int) -> DataFrame:
    """Return the cross-component pairs that share a prefix shingle and can still reach the threshold."""

    def can_reach_threshold(max_overlap, size_col, other_size_col):
        return (100 + percent) * max_overlap >= percent * (
            col(size_col) + col(other_size_col)
        )

    cross_component_shingles = (
        prefixes.groupBy("shingle", "component_id")
        .agg(count("*").alias("n"), F.min("size").alias("size"))
        .groupBy("shingle")
        .agg(
            count("*").alias("n_components"),
            max_by("component_id", struct("n", "component_id")).alias("largest"),
            F.min("size").alias("least_size"),
        )
        .filter(col("n_components") > 1)
    )
    # Probe only with members outside a shingle's largest component, to avoid a quadratic self-join of that component.
    probes = (
        lookup(prefixes, cross_component_shingles, "shingle", "doc_id")
        .filter(
            (col("component_id") != col("largest"))
            & can_reach_threshold(col("rest"), "size", "least_size")
        )
        .select("shingle", "largest", "doc_id", "component_id", "size", "rest")
        .toDF(
            "shingle",
            "largest",
            "other_id",
            "other_component_id",
            "other_size",
            "other_rest",
        )
    )
    component_id = col("component_id")
    is_canonical_cross_pair = (component_id == col("largest")) | (
        component_id < col("other_component_id")
    )
    joined = lookup(prefixes, checkpoint_step(probes, "outsiders"), "shingle", "doc_id")
    return joined.filter(
        is_canonical_cross_pair
        & can_reach_threshold(least("rest", "other_rest"), "size", "other_size")
    )


@keeping_only_result
def _groups(corpus: Corpus, similarity: SimilarityConfig) -> DataFrame:
    schema = "doc_id bigint, n_shingles bigint, digest binary, registers binary"
    sketches = checkpoint_step(
        map_slices(corpus.texts, similarity.sketch, schema), "sketches"
    )
    identical_sets = sketches.filter(col("n_shingles") > 0).groupBy(
        "digest", "n_shingles", "registers"
    )
    classes = checkpoint_step(
        identical_sets.agg(F.min("doc_id").alias("doc_id")), "classes"
    )

    star_edges = _build_star_edges(classes, corpus.n_docs, similarity)
    bucketed_ids = star_edges.select(explode(array("doc_id", "other_id")))
    texts = checkpoint_step(
        split_by_membership(corpus.texts, col("doc_id"), bucketed_ids)[0],
        "bucket_texts",
    )
    components = connected_components(
        _verify_candidate_pairs(star_edges, classes, texts, similarity)
    )

    unresolved = checkpoint_step(
        _find_unresolved_members(star_edges, components), "unsettled"
    )
    if not unresolved.isEmpty():
        prefixes = checkpoint_step(
            _select_prefix_shingles(unresolved.join(texts, "doc_id"), similarity),
            "prefixes",
        )
        extra_edges = _verify_candidate_pairs(
            _find_remaining_pairs(prefixes, similarity.percent),
            classes,
            texts,
            similarity,
        )
        if not extra_edges.isEmpty():
            components = connected_components(components.union(extra_edges))

    component_id = coalesce("component_id", "doc_id").alias("component_id")
    component_by_digest = classes.join(components, "doc_id", "left").select(
        "digest", component_id
    )
    with_components = lookup(
        sketches.drop("registers"), component_by_digest, "digest", "doc_id", "left"
    )
    return with_components.select("doc_id", "n_shingles", component_id).withColumn(
        "kept", col("doc_id") == col("component_id")
    )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates and return ``n_shingles``, ``component_id`` and ``kept`` for each ``doc_id``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true for that document.

    Texts are split on ASCII whitespace, and A-Z are lowercased. A text shorter than a shingle counts as one shingle;
    a null or wordless text has none and matches nothing. Rows with a null id are dropped, and rows that share an id
    produce a single row, for the text that sorts last. Other columns are ignored.
    """
    return _groups(Corpus.of(docs), similarity)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest id in each :func:`find_near_duplicates` cluster.

    Retained rows are unchanged, and rows with a null id are always kept. Rows that share an id are kept or dropped
    together, except that those with identical texts are reduced to one.
    """
    corpus = Corpus.of(docs)
    _, retained = split_by_membership(
        docs,
        col("doc_id"),
        _groups(corpus, similarity).filter(~col("kept")).select("doc_id"),
    )
    if corpus.shared_ids is None:
        return retained
    shared_id_rows, unique_id_rows = split_by_membership(
        retained, col("doc_id"), corpus.shared_ids
    )
    return unique_id_rows.union(shared_id_rows.dropDuplicates(["doc_id", "text"]))
