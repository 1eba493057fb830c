"""Streaming aggregations that update dashboard metrics as analysed articles arrive.

Counts are kept in Spark's state store and checkpointed with the stream's progress, so a restart never
double-counts a row. There is no watermark: late-arriving rows always count towards their own day.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boardmood.functions.measures import sentiment_count_aggs
from boardmood.operators.reports import daily_trend
from boardmood.operators.saved_filters import kpis_from_counts, iter_request_batches
from boardmood.operators.terms import TOP_TERMS_LIMIT, term_counts, top_terms
from boardmood.sources.editions import Publication
from boardmood.streaming.feeds import StreamRun


def start_trend_stream(
    articles: DataFrame, output: Publication, run: StreamRun
) -> StreamingQuery:
    """Publish the daily sentiment trend after each micro-batch."""
    return run.start_counting(
        daily_trend(articles), lambda trend, _: output.publish(trend), "complete"
    )


def start_filter_kpis_stream(
    articles: DataFrame,
    filters: DataFrame,
    report_time: datetime,
    output: Publication,
    run: StreamRun,
) -> StreamingQuery:
    """Publish the KPIs of every saved filter after each micro-batch. The filters are fixed for the run."""
    matches = (
        batch.to_filters(batch.tag(articles))
        for batch in iter_request_batches(filters, report_time)
    )
    counts = (
        reduce(DataFrame.union, matches)
        .groupBy("filter_id")
        .agg(*sentiment_count_aggs("n_total"))
    )
    return run.start_counting(
        counts,
        lambda totals, _: output.publish(kpis_from_counts(totals, filters)),
        "complete",
    )


def start_top_terms_stream(
    articles: DataFrame,
    stop_words: DataFrame,
    output: Publication,
    run: StreamRun,
    k: int = TOP_TERMS_LIMIT,
) -> StreamingQuery:
    """Publish the exact top ``k`` terms by count after each micro-batch. Nothing else may write to ``output``.

    Counts only increase, so the new top terms come from the previous top terms and the terms updated in this batch.
    Ranking only those candidates makes the cost proportional to the batch size rather than the vocabulary size.
    """

    def publish_top_terms(updated_counts: DataFrame, _: int) -> None:
        candidates = (
            updated_counts.union(output.read(updated_counts.schema))
            .groupBy("term")
            .agg(F.max("n").alias("n"))
        )
        output.publish(top_terms(candidates, k))

    return run.start_counting(
        term_counts(articles, stop_words), publish_top_terms, "update", grows=True
    )
