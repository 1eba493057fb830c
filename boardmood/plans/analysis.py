"""Clean, tokenise and score stored articles, writing a CSV snapshot or an incrementally updated table."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import col, count, desc, lit, sha2, when

from boardmood.functions.dates import WINDOW_DAYS, get_window_days
from boardmood.functions.text import Cleaning
from boardmood.operators.cleaning import with_clean_content
from boardmood.operators.segmentation import Dictionary, Segmenter, with_tokens
from boardmood.operators.sentiment import (
    PythonModel,
    SentimentModel,
    model_text,
    with_sentiment,
)
from boardmood.operators.upserts import (
    differs_from_stored,
    patch_rows,
    split_articles_by_bloom_filter,
    join_stored_rows,
)
from boardmood.schemas import ANALYZED_TABLE, ARTICLE_KEY, MUTABLE_COLUMNS
from boardmood.scratch import materialize
from boardmood.sources.day_table import DayPartitionedTable, TimeIndexedDayTable
from boardmood.sources.snapshot_csv import publish_snapshot
from boardmood.sources.store import ArticleStore
from boardmood.sources.tables import repartition_if_needed

PREVIEW_ROWS = 5
SENTIMENT_COLUMNS = ["sentiment_label", "sentiment_score"]
PREVIEW_COLUMNS = ["title", *SENTIMENT_COLUMNS]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Analyzer:
    """Text analysis pipeline configured with a dictionary, sentiment model, segmenter and cleaning rules."""

    dictionary: Dictionary
    model: SentimentModel
    segment: Segmenter = with_tokens
    cleaning: Cleaning = Cleaning()

    def __call__(self, articles: DataFrame) -> DataFrame:
        """Add ``clean_content``, ``tokens``, ``sentiment_label`` and ``sentiment_score``."""
        dictionary = (
            self.dictionary.sharing_worker()
            if isinstance(self.model, PythonModel)
            else self.dictionary
        )
        return with_sentiment(
            self.segment(with_clean_content(articles, self.cleaning), dictionary),
            self.model,
        )


@dataclass(frozen=True)
class AnalysisReport:
    """Result of the analysis job."""

    articles: DataFrame
    n_articles: int
    preview: list[Row]


def select_preview_articles(articles: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n`` articles, ordered by day descending and then by article id."""
    return articles.orderBy(desc("table_day"), "article_id").limit(n)


def analyze_window(
    store: ArticleStore,
    run_day: date,
    analyzer: Analyzer,
    snapshot_path: str,
    num_days: int = WINDOW_DAYS,
    byte_order_mark: bool = False,
) -> AnalysisReport:
    """Analyse the window of days ending on ``run_day`` and replace the CSV snapshot.

    The previous snapshot is left in place if the window is empty or the job fails, for example because
    the model cannot be loaded.
    """
    articles = analyzer(
        repartition_if_needed(store.read(get_window_days(run_day, num_days)))
    )
    observation = Observation()
    analyzed = materialize(
        articles.observe(observation, count("*").alias("n")), "analyzed"
    )
    report = AnalysisReport(
        analyzed,
        observation.get["n"],
        select_preview_articles(analyzed).select(*PREVIEW_COLUMNS).collect(),
    )
    if report.n_articles:
        publish_snapshot(analyzed, snapshot_path, byte_order_mark)
        log.info(
            "Analysed %d articles, starting with %s", report.n_articles, report.preview
        )
    else:
        log.warning(
            "No articles in the %d days up to %s; the snapshot stays as it is.",
            num_days,
            run_day,
        )
    return report


def get_analyzed_table(spark: SparkSession, name: str) -> TimeIndexedDayTable:
    """Return the named catalog table of analysed articles."""
    return TimeIndexedDayTable(spark, name, ANALYZED_TABLE)


def analyze_window_incrementally(
    store: ArticleStore,
    run_day: date,
    analyzer: Analyzer,
    table: DayPartitionedTable,
    num_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Incrementally update the table for the window, and return the keys of the articles that were analysed.

    Only new articles and those whose body was replaced by a late-arriving item are scored. The rest only have their
    title and vote badge updated. Change detection does not read bodies. Pending articles are shuffled before
    analysis, while the rows are still small, and the output is written without rebalancing.
    """
    window_days = get_window_days(run_day, num_days)
    articles = store.read_versions(window_days)
    is_new = col("old").isNull()
    flags = {
        "is_new": is_new,
        "is_due": is_new | ~col("first_seq").eqNullSafe(col("old.first_seq")),
    }
    joined = join_stored_rows(
        articles, table.read(window_days), [*MUTABLE_COLUMNS, "first_seq"]
    ).withColumns(flags)
    changed = joined.filter(col("is_due") | differs_from_stored())
    changes = materialize(
        changed.select(*ARTICLE_KEY, *MUTABLE_COLUMNS, *flags), "changes"
    )
    pending_keys = changes.filter("is_due").select(*ARTICLE_KEY)

    def merge_changes(analyzed: DataFrame, changes: DataFrame) -> DataFrame:
        updates = changes.withColumn("is_known", ~col("is_new")).filter("is_known")
        existing = analyzed.withColumn("is_due", lit(False))
        patched = patch_rows(
            existing, updates, {"is_known": [*MUTABLE_COLUMNS, "is_due"]}
        )
        candidates, _ = split_articles_by_bloom_filter(articles, pending_keys)
        pending = candidates.join(
            pending_keys.hint("shuffle_hash"), ARTICLE_KEY, "left_semi"
        )
        return (
            patched.filter("NOT is_due").drop("is_due").unionByName(analyzer(pending))
        )

    table.merge(changes, merge_changes, rebalance=False)
    return pending_keys


def _text_digests() -> dict[str, Column]:
    return {
        "text_digest": sha2("clean_content", 256),
        "input_digest": sha2(model_text(), 256),
    }


def _reanalyze_changed(changed: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Add ``tokens``, and rescore only rows with ``model_input_changed``. Other rows' label and score are not valid."""
    if isinstance(analyzer.model, PythonModel):
        segmented = analyzer.segment(changed, analyzer.dictionary.sharing_worker())
    else:
        # Materialize because a join-based model scans its input more than once.
        segmented = materialize(
            analyzer.segment(changed, analyzer.dictionary), "changed_texts"
        )
    text = col("clean_content")
    model_input = segmented.withColumns(
        {"whole_text": text, "clean_content": when(col("model_input_changed"), text)}
    )
    return (
        with_sentiment(model_input, analyzer.model)
        .drop("clean_content")
        .withColumnRenamed("whole_text", "clean_content")
    )


def apply_cleaning_rules(
    store: ArticleStore, analyzer: Analyzer, table: DayPartitionedTable
) -> DataFrame:
    """Reapply the analyzer's cleaning rules to the analysed table, and return the resulting changes.

    Only changed texts are segmented again, and only those whose model input (the text's prefix) changed are rescored.
    Unchanged day partitions are not rewritten, so a rerun is a no-op. The result has the key, ``previous_label`` and
    ``model_input_changed`` of every article whose text changed. Texts are compared by digest to keep the old text
    out of the join. Articles that are no longer in the store, or whose stored body differs, are left unchanged.
    """
    days = table.days()
    existing = table.read(days).withColumns(_text_digests())
    cleaned = with_clean_content(
        store.read_versions(days), analyzer.cleaning
    ).withColumns(_text_digests())
    joined = join_stored_rows(
        cleaned, existing, [*_text_digests(), "first_seq", "sentiment_label"]
    )
    has_same_body = col("first_seq").eqNullSafe(col("old.first_seq"))
    changed = joined.filter(
        has_same_body & (col("text_digest") != col("old.text_digest"))
    ).select(
        *ARTICLE_KEY,
        "clean_content",
        col("old.sentiment_label").alias("previous_label"),
        (~col("input_digest").eqNullSafe(col("old.input_digest"))).alias(
            "model_input_changed"
        ),
    )
    flags = {"is_new": lit(False), "text_changed": lit(True)}
    changes = materialize(
        _reanalyze_changed(changed, analyzer).withColumns(flags), "changes"
    )
    columns_by_flag = {
        "text_changed": ["clean_content", "tokens"],
        "model_input_changed": SENTIMENT_COLUMNS,
    }
    table.merge(
        changes,
        lambda analyzed, patches: patch_rows(analyzed, patches, columns_by_flag),
    )
    return changes.select(*ARTICLE_KEY, "previous_label", *columns_by_flag)
