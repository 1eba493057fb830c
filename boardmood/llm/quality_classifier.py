"""Quality classifier: a small MLP over pooled random-indexing word vectors (Kanerva et al. 2000).

Each word has a sparse random index vector derived from its hash, and another for its shape, such as "capitalised,
short, ends in a comma". Its context vector is the sum of its neighbours' index vectors across the corpus. Words
are hashed into a fixed number of buckets, one context vector each, so model size is independent of corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from boardmood.llm.arrays import (
    mix64,
    offsets_to_row_ids,
    run_start_mask,
    to_list_array,
)
from boardmood.llm.batches import Columns, slices, whole_text, with_computed_columns
from boardmood.llm.network import MLPClassifier, fit_network
from boardmood.llm.texts import (
    CONTINUATION_BYTES,
    DIGITS,
    LEAD_BYTES,
    LOWER_CASE,
    UPPER_CASE,
    Texts,
)

DIMENSIONS = 64
NUM_NONZEROS = 4
BUCKET_BITS = 14
NUM_BUCKETS = 1 << BUCKET_BITS
NUM_FEATURES = 2 * DIMENSIONS + 3
WORDS_PER_CHUNK = 8192


def _hash_words_and_shapes(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word hashes, the word shape hashes and the per-text offsets."""
    byte_classes = np.arange(256)
    for class_bytes in (
        LOWER_CASE + LEAD_BYTES + CONTINUATION_BYTES,
        UPPER_CASE,
        DIGITS,
    ):
        byte_classes[list(class_bytes)] = class_bytes[0]
    batch = Texts.of(texts)
    words = batch.split()
    shapes = np.minimum((words.ends - words.starts) // 4, 5)
    for positions in (words.starts, (words.starts + words.ends) // 2, words.ends - 1):
        shapes = shapes << 8 | byte_classes[batch.data[positions]]
    return batch.hashes(words), mix64(shapes), words.offsets


def _index_entries(hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the dimensions and signs of the index vectors' non-zero entries, one per equal-sized segment."""
    segment_size = DIMENSIONS // NUM_NONZEROS
    for segment in range(NUM_NONZEROS):
        bits = (hashes >> 8 * segment).astype(np.uint8)
        yield (bits & segment_size - 1) + np.uint8(segment * segment_size), (
            bits >> 7
        ).view(np.int8) * np.int8(2) - np.int8(1)


def _hash_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - BUCKET_BITS).view(np.int64)


def _sum_context_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(NUM_BUCKETS * DIMENSIONS, np.int64)
    for batch in batches:
        for texts in slices(batch["text"]):
            word_hashes, shape_hashes, offsets = _hash_words_and_shapes(texts)
            row_starts = _hash_to_buckets(word_hashes) * DIMENSIONS
            same_text = (~run_start_mask(offsets_to_row_ids(offsets))[1:]).astype(
                np.int64
            )
            for dims, signs in (
                *_index_entries(word_hashes),
                *_index_entries(shape_hashes),
            ):
                np.add.at(sums, row_starts[:-1] + dims[1:], signs[1:] * same_text)
                # Reverse the previous word's vector to distinguish left context from right context.
                np.add.at(
                    sums,
                    row_starts[1:] + (DIMENSIONS - 1 - dims[:-1]),
                    signs[:-1] * same_text,
                )
    sums = sums.reshape(NUM_BUCKETS, DIMENSIONS)
    nonzero_buckets = np.flatnonzero(sums.any(1))
    yield pa.record_batch(
        {"bucket": nonzero_buckets}
        | {f"d{dim}": sums[nonzero_buckets, dim] for dim in range(DIMENSIONS)}
    )


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Compute L2-normalised context vectors from all texts. Each task pre-aggregates its sums before the shuffle."""
    dim_cols = [f"d{dim}" for dim in range(DIMENSIONS)]
    schema = ", ".join(f"{name} bigint" for name in ["bucket", *dim_cols])
    partial_sums_df = docs.select(whole_text().alias("text")).mapInArrow(
        _sum_context_vectors, schema
    )
    buckets, *sums = partial_sums_df.groupBy("bucket").sum(*dim_cols).toArrow().columns
    vectors = np.zeros((NUM_BUCKETS, DIMENSIONS))
    vectors[buckets.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in sums]
    )
    return (
        vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    ).astype(np.float32)


def embed_texts(texts: pa.Array, word_vectors: np.ndarray) -> np.ndarray:
    """Return one feature vector per text, or zeros for a text with no words.

    The features are the mean context vector, the mean shape vector, the norm of the mean index vector (high for low
    lexical diversity), the mean dot product of adjacent index vectors (high when words repeat consecutively) and the
    log word count.
    """
    word_hashes, shape_hashes, offsets = _hash_words_and_shapes(texts)
    text_ids = offsets_to_row_ids(offsets)
    buckets = _hash_to_buckets(word_hashes)
    word_counts = np.diff(offsets)
    row_starts = text_ids * DIMENSIONS

    def sum_index_vectors(hashes: np.ndarray) -> np.ndarray:
        entries = _index_entries(hashes)
        sums = sum(
            np.bincount(row_starts + dims, signs, len(texts) * DIMENSIONS)
            for dims, signs in entries
        )
        return sums.reshape(len(texts), DIMENSIONS)

    context_sums = np.zeros((len(texts), DIMENSIONS))
    chunk_bounds = np.union1d(
        offsets,
        np.flatnonzero(
            (np.arange(len(word_hashes)) - offsets[text_ids]) % WORDS_PER_CHUNK == 0
        ),
    ).tolist()
    for start, end in zip(chunk_bounds, chunk_bounds[1:]):
        context_sums[text_ids[start]] += word_vectors.take(
            buckets[start:end], axis=0
        ).sum(0)
    dot_products = sum(
        (dims[1:] == dims[:-1]) * signs[1:] * signs[:-1]
        for dims, signs in _index_entries(word_hashes)
    )
    adjacent_similarity = (
        np.bincount(
            text_ids[1:], dot_products * (text_ids[1:] == text_ids[:-1]), len(texts)
        )
        / NUM_NONZEROS
    )
    sums = np.column_stack(
        [
            context_sums,
            sum_index_vectors(shape_hashes),
            np.linalg.norm(sum_index_vectors(word_hashes), axis=1),
            adjacent_similarity,
        ]
    )
    return np.column_stack(
        [sums / np.maximum(word_counts, 1)[:, None], np.log1p(word_counts) / 10]
    ).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """The context vectors (4 MiB) and the MLP that classifies the pooled features."""

    word_vectors: np.ndarray
    network: MLPClassifier


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> QualityModel:
    """Learn word vectors from all texts and train the MLP on ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Training uses at most ``max_examples`` labelled documents, sampled by id hash. Labels with a null field or no
    matching document are ignored, and multiple labels for an id are averaged. An id with several texts counts once.
    """
    word_vectors = learn_word_vectors(docs)
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(word_vectors)
    sampled_labels_df = (
        labels.filter(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(avg(col("quality").cast("double")).alias("target"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw", "doc_id")
        .limit(max_examples)
    )

    def compute_features(texts: pa.Array) -> Columns:
        return {
            "features": to_list_array(
                embed_texts(texts, broadcast_vectors.value).ravel(),
                np.arange(len(texts) + 1) * NUM_FEATURES,
            )
        }

    labelled_df = docs.select("doc_id", "text").join(
        broadcast(sampled_labels_df), "doc_id"
    )
    features_df = with_computed_columns(
        labelled_df, whole_text(), compute_features, "features array<float>"
    )
    examples = (
        features_df.groupBy("draw", "target")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("draw")
    )
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
    )
    return QualityModel(
        word_vectors, fit_network(feature_matrix, examples["target"].to_numpy())
    )


def with_quality_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the calibrated probability of good quality. Uses only the text and requires no shuffle.

    Null or empty text is scored as the zero vector. A model fitted without labels scores every row 0.5.
    """
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(model.word_vectors)
    network = model.network

    def score_batch(texts: pa.Array) -> Columns:
        # Round off floating-point noise, since matrix products vary slightly with batch size.
        return {
            "score": network.probabilities(
                embed_texts(texts, broadcast_vectors.value)
            ).round(9)
        }

    return with_computed_columns(docs, whole_text(), score_batch, "score double")
