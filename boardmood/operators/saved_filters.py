"""Evaluates all saved dashboard filters ``(filter_id, range_days, keyword)`` in batches.

Instead of being joined to the articles, filters become expressions that tag each article with the requests it
matches. Each pattern is compiled once, identical requests are deduplicated, and only matches produce rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime
from itertools import batched, chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, bit_get, col, explode, expr, lit, sequence, when

from boardmood.functions.filters import is_valid_keyword, get_keyword_error
from boardmood.functions.measures import safe_divide, sentiment_count_aggs
from boardmood.operators.ranking import top_k_per_group
from boardmood.operators.reports import (
    DETAIL_COLUMNS,
    DETAIL_ROW_LIMIT,
    Request,
    daily_trend,
)
from boardmood.operators.terms import TOP_TERMS_LIMIT, term_counts, top_terms
from boardmood.operators.word_cloud import (
    build_word_cloud_from_bigrams,
    count_neighbours,
)
from boardmood.scratch import new_scratch_path

# Limited by the 63 non-sign bits of a bigint bitmask. Additional filters require more passes over the articles.
FILTERS_PER_PASS = 63


@dataclass(frozen=True)
class RequestBatch:
    """A batch of distinct requests, each mapped to the IDs of the filters that share it."""

    filter_ids: dict[Request, list[int]]

    def mark(self, articles: DataFrame) -> DataFrame:
        """Add ``requests``, a bitmask with one bit set for each request the article matches."""
        bits = (
            when(request.keeps(), 1 << index).otherwise(0)
            for index, request in enumerate(self.filter_ids)
        )
        return articles.withColumn("requests", sum(bits, lit(0).cast("long")))

    def split(self, df: DataFrame) -> DataFrame:
        """Explode the ``requests`` bitmask into one row per set bit, with the bit index as ``request``."""
        indices = sequence(lit(0), lit(len(self.filter_ids)))
        set_bits = F.filter(indices, lambda index: bit_get("requests", index) == 1)
        return df.withColumn("request", explode(set_bits)).drop("requests")

    def counted(
        self, articles: DataFrame, count_fn: Callable[[DataFrame, list[str]], DataFrame]
    ) -> DataFrame:
        """Count ``tokens`` with ``count_fn(df, grouping_columns)`` and sum the resulting ``n`` per ``request``.

        Each article is processed once regardless of how many requests it matches, and skipped if it matches none.
        """
        with_bitmask = self.mark(articles).withColumn(
            "tokens", when(col("requests") != 0, col("tokens"))
        )
        partial_counts = self.split(count_fn(with_bitmask, ["requests"]))
        return partial_counts.groupBy(*partial_counts.drop("n").columns).agg(
            F.sum("n").alias("n")
        )

    def tag(self, articles: DataFrame) -> DataFrame:
        """Return one row per article and matching ``request``."""
        return self.split(self.mark(articles))

    def to_filters(self, results: DataFrame) -> DataFrame:
        """Fan out each ``request``'s rows to every ``filter_id`` that shares it."""
        id_arrays_sql = ", ".join(
            f"array({', '.join(f'{filter_id}L' for filter_id in ids)})"
            for ids in self.filter_ids.values()
        )
        ids_by_request = expr(f"array({id_arrays_sql})").cast("array<array<bigint>>")
        return results.select(
            explode(ids_by_request[col("request")]).alias("filter_id"), "*"
        ).drop("request")


def iter_request_batches(
    filters: DataFrame, report_time: datetime
) -> Iterator[RequestBatch]:
    """Yield one batch per pass, skipping filters with an invalid keyword. Always yields at least one batch."""
    filter_rows = filters.select("filter_id", "range_days", "keyword").toLocalIterator()
    chunks = batched(
        (
            row
            for row in filter_rows
            if not get_keyword_error(filters.sparkSession, row.keyword)
        ),
        FILTERS_PER_PASS,
    )
    for chunk in chain([next(chunks, ())], chunks):
        filter_ids = {}
        for filter_id, range_days, keyword in chunk:
            filter_ids.setdefault(
                Request(report_time, range_days, keyword or None), []
            ).append(filter_id)
        yield RequestBatch(filter_ids)


def evaluate_filters(
    filters: DataFrame,
    report_time: datetime,
    query_fn: Callable[[RequestBatch], DataFrame],
) -> DataFrame:
    """Run ``query_fn`` on each request batch and return the combined results by ``filter_id``."""
    batch_results = (
        batch.to_filters(query_fn(batch))
        for batch in iter_request_batches(filters, report_time)
    )
    first = next(batch_results)
    second = next(batch_results, None)
    if second is None:
        return first
    scratch_path = new_scratch_path(filters.sparkSession, "answers")
    for result in chain([first, second], batch_results):
        result.write.parquet(scratch_path, mode="append")
    return filters.sparkSession.read.schema(first.schema).parquet(scratch_path)


def kpis_from_counts(counts: DataFrame, filters: DataFrame) -> DataFrame:
    """Build one KPI row per filter, filling in zeros for filters missing from ``counts``."""
    all_filters = filters.select(
        "filter_id", is_valid_keyword(col("keyword")).alias("keyword_valid")
    )
    filter_counts = all_filters.join(counts, "filter_id", "left").fillna(
        0, ["n_total", "n_positive", "n_negative"]
    )
    return filter_counts.withColumns(
        {
            f"{polarity}_pct": safe_divide(100 * col(f"n_{polarity}"), col("n_total"))
            for polarity in ("positive", "negative")
        }
    )


def kpis_per_filter(
    articles: DataFrame, filters: DataFrame, report_time: datetime
) -> DataFrame:
    """Compute KPIs for each filter. A filter with an invalid keyword matches nothing and is flagged as invalid."""
    counts = evaluate_filters(
        filters,
        report_time,
        lambda batch: batch.tag(articles)
        .groupBy("request")
        .agg(*sentiment_count_aggs("n_total")),
    )
    return kpis_from_counts(counts, filters)


def trend_per_filter(
    articles: DataFrame, filters: DataFrame, report_time: datetime
) -> DataFrame:
    """Compute the daily sentiment trend for each filter."""
    return evaluate_filters(
        filters,
        report_time,
        lambda batch: daily_trend(batch.tag(articles), ["request"]),
    )


def top_terms_per_filter(
    articles: DataFrame,
    filters: DataFrame,
    report_time: datetime,
    stop_words: DataFrame,
    k: int = TOP_TERMS_LIMIT,
) -> DataFrame:
    """Return the ``k`` most frequent terms for each filter."""

    def compute_top_terms(batch: RequestBatch) -> DataFrame:
        counts = batch.counted(articles, lambda df, by: term_counts(df, stop_words, by))
        return top_terms(counts, k, ["request"])

    return evaluate_filters(filters, report_time, compute_top_terms)


def word_cloud_per_filter(
    articles: DataFrame,
    filters: DataFrame,
    report_time: datetime,
    stop_words: DataFrame,
    k: int = TOP_TERMS_LIMIT,
) -> DataFrame:
    """Build a word cloud for each filter. Spellings and phrases are derived only from that filter's articles."""

    def compute_word_cloud(batch: RequestBatch) -> DataFrame:
        return build_word_cloud_from_bigrams(
            batch.counted(articles, count_neighbours), stop_words, k, ["request"]
        )

    return evaluate_filters(filters, report_time, compute_word_cloud)


def detail_rows_per_filter(
    articles: DataFrame,
    filters: DataFrame,
    report_time: datetime,
    n: int = DETAIL_ROW_LIMIT,
) -> DataFrame:
    """Return the first ``n`` articles for each filter in snapshot order, numbered by ``row_rank``."""

    def get_detail_rows(batch: RequestBatch) -> DataFrame:
        ranked = top_k_per_group(
            batch.tag(articles), ["request"], [asc("row_id")], n, "row_rank"
        )
        return ranked.select("request", "row_id", "row_rank", *DETAIL_COLUMNS)

    return evaluate_filters(filters, report_time, get_detail_rows)
