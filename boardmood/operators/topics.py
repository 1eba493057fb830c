"""Clusters articles into topics learned from term co-occurrence.

The method is spectral clustering of the terms. A few passes of subspace iteration (Halko, Martinsson and
Tropp, 2011) find the leading eigenvectors of the term co-occurrence matrix without materializing that matrix or
any term pairs. The eigenvectors are then rotated to align with one topic each (Damle, Minden and Ying, 2019).
This needs far fewer passes than LDA and, unlike LDA or k-means, cannot converge to a poor local optimum.

The full vocabulary is used. Term vectors are stored as DataFrame rows, and only square matrices sized by the
subspace dimension are collected to the driver. Articles are hash-partitioned into blocks of similar size. In each pass,
a term's vector is shuffled once to each block containing the term and once back, however many articles mention it.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_position,
    array_sort,
    arrow_udf,
    asc,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from boardmood.functions.measures import net_sentiment, sentiment_count_aggs
from boardmood.operators.ranking import top_k_per_group
from boardmood.operators.terms import filter_valid_terms
from boardmood.scratch import materialize

# Topic ID for articles with no valid terms.
NO_TOPIC = 0
POWER_ITERATIONS = 6
# Oversampling the subspace speeds up convergence of the leading eigenvectors.
OVERSAMPLING_DIMS = 16
# Regularization added to every article length and term frequency, so that very short articles and articles
# made up of unique terms do not form their own topics.
LENGTH_DAMPING = 30
FREQUENCY_DAMPING = 5
# A task holds one block in memory at a time, using a few numbers per (article, term) mention.
MENTIONS_PER_BLOCK = 1_000_000


def discover_topics(
    articles: DataFrame,
    stop_words: DataFrame,
    topics: int = 8,
    terms_per_topic: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Return the ``leading_terms``, article count and sentiment for each ``topic``, numbered from 1.

    Every article is assigned to exactly one topic.
    """
    indexed = articles.select(
        monotonically_increasing_id().alias("article"), "sentiment_label", "tokens"
    )
    indexed = materialize(indexed, "articles")
    tokens = indexed.select("article", explode(array_distinct("tokens")).alias("term"))
    mentions = materialize(
        filter_valid_terms(tokens, stop_words).select("article", "term"), "mentions"
    )
    if mentions.isEmpty():
        counts = indexed.groupBy(lit(NO_TOPIC).alias("topic")).agg(
            *sentiment_count_aggs()
        )
        summary = counts.withColumn("leading_terms", lit(None))
    else:
        postings = _build_postings(mentions)
        topic_weights, n_topics = _fit_topic_weights(mentions, postings, topics, seed)
        dominant_topic = (
            array_position("vector", array_max("vector")).cast("int").alias("topic")
        )
        article_vectors = _apply_per_block(
            postings,
            topic_weights,
            _compute_article_vectors,
            "article long, vector array<double>",
        )
        assigned = indexed.join(
            article_vectors.select("article", dominant_topic), "article", "left"
        )
        counts = (
            assigned.fillna({"topic": NO_TOPIC})
            .groupBy("topic")
            .agg(*sentiment_count_aggs())
        )
        summary = counts.join(
            _top_terms_per_topic(topic_weights, n_topics, terms_per_topic),
            "topic",
            "left",
        )
    leading_terms = coalesce("leading_terms", array().cast("array<string>")).alias(
        "leading_terms"
    )
    return summary.select(
        "topic",
        leading_terms,
        *counts.columns[1:],
        net_sentiment().alias("net_sentiment"),
    )


def _build_postings(mentions: DataFrame) -> DataFrame:
    """Build an inverted index of ``articles`` per ``block`` and ``term``. Each article belongs to exactly one block."""
    block = pmod(
        xxhash64("article"), lit(math.ceil(mentions.count() / MENTIONS_PER_BLOCK))
    ).alias("block")
    article_ids = sort_array(collect_list("article")).alias("articles")
    return materialize(mentions.groupBy(block, "term").agg(article_ids), "postings")


def _apply_per_block(
    postings: DataFrame, terms: DataFrame, function: Callable, schema: str
) -> DataFrame:
    """Apply ``function`` to each block's postings and term vectors, with frequent terms down-weighted."""
    scaled = transform(
        "vector", lambda value: value / sqrt(col("n") + FREQUENCY_DAMPING)
    )
    # Spark rejects a cogroup whose two sides share a column, so alias the columns to make them distinct attributes.
    block_terms = postings.select(
        col("block").alias("block"), col("term").alias("term")
    )
    block_vectors = block_terms.join(
        terms.select("term", scaled.alias("vector")), "term"
    )
    return (
        postings.groupBy("block")
        .cogroup(block_vectors.groupBy("block"))
        .applyInArrow(function, schema)
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]).cast(
        pa.list_(pa.float64())
    )


def _scatter_add(
    vectors: np.ndarray, source_indices: np.ndarray, target_indices: np.ndarray
) -> np.ndarray:
    """Sum the source vectors for each target. Works column by column to avoid allocating a vector per pair."""
    return np.column_stack(
        [
            np.bincount(target_indices, column[source_indices])
            for column in np.ascontiguousarray(vectors.T)
        ]
    )


class _PostingsBlock:
    """A block's ``articles`` and their ``vectors``, plus the term index and article index of each mention."""

    def __init__(self, postings: pa.Table, terms: pa.Table):
        self.frequencies = pc.list_value_length(postings["articles"]).to_numpy()
        self.term_of = np.repeat(np.arange(len(postings)), self.frequencies)
        self.articles, self.article_of, lengths = np.unique(
            pc.list_flatten(postings["articles"]).to_numpy(),
            return_inverse=True,
            return_counts=True,
        )
        aligned_vectors = terms["vector"].take(
            pc.index_in(postings["term"], terms["term"])
        )
        sums = _scatter_add(
            pc.list_flatten(aligned_vectors).to_numpy().reshape(len(postings), -1),
            self.term_of,
            self.article_of,
        )
        # Normalize by article length so that one long article does not outweigh many short ones.
        self.vectors = sums / (lengths + LENGTH_DAMPING)[:, None]


def _compute_article_vectors(postings: pa.Table, terms: pa.Table) -> pa.Table:
    block = _PostingsBlock(postings, terms)
    return pa.table(
        {"article": block.articles, "vector": _to_list_array(block.vectors)}
    )


def _partial_term_sums(postings: pa.Table, terms: pa.Table) -> pa.Table:
    """Return each term's document frequency ``n`` and the sum of its article vectors within one block."""
    block = _PostingsBlock(postings, terms)
    sums = _scatter_add(block.vectors, block.article_of, block.term_of)
    return pa.table(
        {
            "term": postings["term"],
            "n": block.frequencies,
            "vector": _to_list_array(sums),
        }
    )


def _aggregate_term_vectors(partial_sums: DataFrame, n_dims: int) -> DataFrame:
    """Sum the partial ``n`` and ``vector`` values per term, and scale each vector down by its damped frequency."""
    sums_sql = ", ".join(
        f"sum(vector[{i}]) / sqrt(sum(n) + {FREQUENCY_DAMPING})" for i in range(n_dims)
    )
    term_vectors = partial_sums.groupBy("term").agg(
        expr(f"array({sums_sql})").alias("vector"), F.sum("n").alias("n")
    )
    return materialize(term_vectors, "term_vectors")


def _multiply_by_matrix(terms: DataFrame, matrix: np.ndarray) -> DataFrame:
    @arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        return _to_list_array(
            vectors.flatten().to_numpy().reshape(-1, len(matrix)) @ matrix
        )

    return terms.withColumn("vector", multiply("vector"))


def _orthonormalizing_transform(terms: DataFrame, n_dims: int) -> np.ndarray:
    """Return the matrix that orthonormalizes the term vectors' columns, ordered by descending eigenvalue."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((n_dims, n_dims))
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().reshape(-1, n_dims)
            gram += vectors.T @ vectors
        yield pa.record_batch({"cell": np.arange(gram.size), "share": gram.ravel()})

    gram_entries = (
        terms.select("vector")
        .mapInArrow(compute_partial_gram, "cell long, share double")
        .groupBy("cell")
        .sum("share")
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram_entries.toArrow().sort_by("cell")[1].to_numpy().reshape(n_dims, n_dims)
    )
    nonzero_indices = np.flatnonzero(eigenvalues > 1e-12 * eigenvalues[-1])[::-1]
    return eigenvectors[:, nonzero_indices] / np.sqrt(eigenvalues[nonzero_indices])


def _fit_topic_weights(
    mentions: DataFrame, postings: DataFrame, count: int, seed: int
) -> tuple[DataFrame, int]:
    """Return each term's topic weights and the number of topics, which is ``count`` capped at the rank of the data."""
    n_dims = count + OVERSAMPLING_DIMS
    random_init_sql = ", ".join(
        f"xxhash64(article, {seed}, {i}) / 9e18" for i in range(n_dims)
    )
    terms = _aggregate_term_vectors(
        mentions.withColumns(
            {"n": lit(1), "vector": expr(f"array({random_init_sql})")}
        ),
        n_dims,
    )
    for _ in range(POWER_ITERATIONS - 1):
        matrix = _orthonormalizing_transform(terms, n_dims)
        n_dims = matrix.shape[1]
        partial_sums = _apply_per_block(
            postings,
            _multiply_by_matrix(terms, matrix),
            _partial_term_sums,
            "term string, n int, vector array<double>",
        )
        terms = _aggregate_term_vectors(partial_sums, n_dims)
    matrix = _orthonormalizing_transform(terms, n_dims)[:, :count]
    embeddings = materialize(_multiply_by_matrix(terms, matrix), "term_directions")
    return (
        _multiply_by_matrix(
            embeddings, _compute_topic_rotation(embeddings, matrix.shape[1])
        ),
        matrix.shape[1],
    )


def _squared_projection_norm(basis: np.ndarray) -> Column:
    """Return the squared norm of ``vector`` projected onto the span of the orthonormal rows of ``basis``."""
    dot_products = (
        " + ".join(f"vector[{i}] * {value:e}" for i, value in enumerate(row))
        for row in basis
    )
    return expr(" + ".join(f"pow({dot_product}, 2)" for dot_product in dot_products))


def _compute_topic_rotation(embeddings: DataFrame, count: int) -> np.ndarray:
    """Select maximally dissimilar anchor terms and return the rotation that best aligns each axis with one of them."""
    anchors, residual_basis = [], np.eye(count)
    while len(residual_basis):
        anchors.append(
            embeddings.orderBy(_squared_projection_norm(residual_basis).desc(), "term")
            .first()
            .vector
        )
        residual_basis = np.linalg.svd(anchors).Vh[len(anchors) :]
    u, _, vh = np.linalg.svd(np.transpose(anchors))
    return u @ vh


def _top_terms_per_topic(topic_weights: DataFrame, count: int, k: int) -> DataFrame:
    """Return the top ``k`` terms per topic, ranked by their weight minus their mean weight across topics."""
    mean = (
        aggregate("vector", lit(0.0), lambda acc, weight: acc + weight) / count
        if count > 1
        else lit(0)
    )
    weights = topic_weights.select(
        "term", mean.alias("mean"), posexplode("vector").alias("theme", "weight")
    )
    ranked = top_k_per_group(
        weights,
        ["theme"],
        [(col("weight") - col("mean")).desc(), asc("term")],
        k,
        "rank",
    )
    sorted_terms = array_sort(collect_list(struct("rank", "term")))["term"]
    return ranked.groupBy((col("theme") + 1).alias("topic")).agg(
        sorted_terms.alias("leading_terms")
    )
