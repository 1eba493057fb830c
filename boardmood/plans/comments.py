"""Score reader comments from saved pages and compare them with each article's sentiment."""

from pyspark.sql import DataFrame, SparkSession

from boardmood.concurrency import run_concurrently
from boardmood.functions.text import Cleaning
from boardmood.operators.comments import (
    extract_discussion_texts,
    filter_comments,
    summarize_reader_reactions,
    score_discussions,
)
from boardmood.operators.pages import PageLayout
from boardmood.operators.sentiment import SentimentModel
from boardmood.schemas import SCORED_COMMENTS
from boardmood.scratch import materialized
from boardmood.sources.editions import Publication


def score_comments(
    article_pages: DataFrame,
    domains: tuple[str, ...],
    model: SentimentModel,
    output_path: str,
    layout: PageLayout = PageLayout(),
    cleaning: Cleaning = Cleaning(),
) -> DataFrame:
    """Atomically publish the ``comments`` and ``reactions`` tables, and return the published ``reactions``.

    Each page is parsed and each text scored only once. A failed run publishes nothing and is safe to retry. A
    join-based model must be created with ``COMMENT_KEY`` as its key.
    """
    spark = article_pages.sparkSession
    texts = score_discussions(
        extract_discussion_texts(article_pages, domains, layout), model, cleaning
    )
    publication = Publication.at(spark, output_path)
    with materialized(
        texts, "scored_texts"
    ) as scored, publication.new_edition() as version_dir:
        reactions = summarize_reader_reactions(scored)
        write_tasks = (
            lambda: filter_comments(scored).write.parquet(f"{version_dir}/comments"),
            lambda: reactions.write.parquet(f"{version_dir}/reactions"),
        )
        run_concurrently(spark, write_tasks)
    return publication.read(reactions.schema, "reactions")


def read_comments(spark: SparkSession, path: str) -> DataFrame:
    """Read the comments most recently published by :func:`score_comments`, with their labels and scores."""
    return Publication(spark, path).read(SCORED_COMMENTS, "comments")
