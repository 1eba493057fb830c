"""Queries that score the stored articles, and dry runs of the analysis, training and daily jobs."""

import logging
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from boardmood.files import exists
from boardmood.functions.dates import subtract_days, get_window_days
from boardmood.functions.text import SYSTEM_MARKERS, WORD_CHARACTERS, Cleaning
from boardmood.operators.cleaning import with_clean_content
from boardmood.operators.estimates import estimate_sentiment_shares
from boardmood.operators.learning import (
    compute_confusion_matrix,
    get_latest_hand_labels,
)
from boardmood.operators.reports import daily_trend
from boardmood.operators.sentiment import SentimentModel, with_sentiment
from boardmood.operators.upserts import patch_rows
from boardmood.plans import daily
from boardmood.plans.analysis import (
    PREVIEW_COLUMNS,
    SENTIMENT_COLUMNS,
    analyze_window,
    get_analyzed_table,
    apply_cleaning_rules,
    select_preview_articles,
    analyze_window_incrementally,
)
from boardmood.plans.dashboard import read_panel
from boardmood.plans.ingest import load_items
from boardmood.plans.training import train_distilled_model, train_on_hand_labels
from boardmood.queries import inputs
from boardmood.queries.inputs import DOMAINS, REPORT_TIME, RUN_DAY
from boardmood.schemas import ARTICLE_KEY
from boardmood.scratch import new_scratch_path, new_scratch_table_name
from boardmood.sources.day_table import build_day_filter
from boardmood.sources.models import load_onnx_model
from boardmood.sources.snapshot_csv import publish_snapshot, read_snapshot
from boardmood.sources.tables import read_table, repartition_if_needed, get_table_path

# Strip two more variants of the edit marker, and preserve decimals, percentages and rarer Chinese characters.
REVISED_CLEANING = Cleaning(
    markers=(*SYSTEM_MARKERS, "※編輯:", "※ 編輯："),
    kept=WORD_CHARACTERS + r".%\x{9FA6}-\x{9FFF}\x{20000}-\x{2A6DF}",
)
HAND_LABELS_HOLDOUT_START = subtract_days(RUN_DAY, 1)
SNAPSHOT_HOLDOUT_START = REPORT_TIME - timedelta(days=2)
MODEL_FOLDER = "sentiment_model"

log = logging.getLogger(__name__)


def _read_window_articles(
    spark: SparkSession, data_dir: str, run_day: date
) -> DataFrame:
    return repartition_if_needed(
        read_table(spark, data_dir, "daily_articles").filter(
            build_day_filter(get_window_days(run_day))
        )
    )


def score_sentiment(
    spark: SparkSession, data_dir: str, model: SentimentModel | None = None
) -> DataFrame:
    """Return each stored article's label and confidence, using ``model`` or the data directory's cue model."""
    scored = with_sentiment(
        inputs.load_cleaned_articles(spark, data_dir),
        model or inputs.model(spark, data_dir),
    )
    return scored.select(*ARTICLE_KEY, *SENTIMENT_COLUMNS)


def score_sentiment_pretrained(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Run :func:`score_sentiment` with the pretrained ONNX model in ``model_dir``.

    Defaults to ``sentiment_model`` in the data directory, falling back to the cue model with a warning if it is missing.
    An explicit ``model_dir`` must exist.
    """
    default_model_dir = f"{data_dir}/{MODEL_FOLDER}"
    if model_dir is None and not exists(spark, default_model_dir):
        log.warning(
            "There is no pretrained model at %s; scoring with the cue model instead.",
            default_model_dir,
        )
        return score_sentiment(spark, data_dir)
    return score_sentiment(
        spark, data_dir, load_onnx_model(spark, model_dir or default_model_dir)
    )


def weekly_sentiment_trend(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Count articles by day and sentiment for the last seven days, scoring the stored articles directly."""
    cleaned = with_clean_content(_read_window_articles(spark, data_dir, run_day))
    return daily_trend(with_sentiment(cleaned, inputs.model(spark, data_dir)))


def preview_scores(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return the titles, labels and scores that the analysis job previews as a sanity check of the model."""
    cleaned = with_clean_content(
        select_preview_articles(_read_window_articles(spark, data_dir, run_day))
    )
    return with_sentiment(cleaned, inputs.model(spark, data_dir)).select(
        *PREVIEW_COLUMNS
    )


def sampled_sentiment_shares(
    spark: SparkSession, data_dir: str, sample_size: int = 1000, seed: int = 0
) -> DataFrame:
    """Estimate each stored day's positive and negative shares from at most ``sample_size`` of its articles."""
    return estimate_sentiment_shares(
        read_table(spark, data_dir, "daily_articles"),
        inputs.model(spark, data_dir),
        sample_size,
        seed,
    )


def evaluate_sentiment_model(
    spark: SparkSession, data_dir: str, model: SentimentModel | None = None
) -> DataFrame:
    """Return a model's confusion matrix against the hand labels. Only labelled articles are scored."""
    hand_labels = get_latest_hand_labels(read_table(spark, data_dir, "article_labels"))
    labelled = repartition_if_needed(
        read_table(spark, data_dir, "daily_articles")
    ).join(hand_labels, ARTICLE_KEY)
    return compute_confusion_matrix(
        with_sentiment(
            with_clean_content(labelled), model or inputs.model(spark, data_dir)
        )
    )


def train_sentiment_classifier(
    spark: SparkSession, data_dir: str, holdout_start: date = HAND_LABELS_HOLDOUT_START
) -> DataFrame:
    """Train on the hand-labelled articles before ``holdout_start``, and return predictions for the holdout set."""
    articles = read_table(spark, data_dir, "daily_articles")
    labels = read_table(spark, data_dir, "article_labels")
    dictionary = inputs.dictionary(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    return train_on_hand_labels(
        articles, labels, dictionary, holdout_start, model_path
    ).predictions


def learn_snapshot_labels(
    spark: SparkSession, data_dir: str, holdout_start: datetime = SNAPSHOT_HOLDOUT_START
) -> DataFrame:
    """Train a distilled model on the snapshot's labels before ``holdout_start``, and return its holdout predictions."""
    snapshot = inputs.load_tokenized_snapshot(spark, data_dir)
    return train_distilled_model(
        snapshot, holdout_start, new_scratch_path(spark, "model")
    ).predictions


def analyze_recent_articles(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Run the analysis job, which publishes the CSV snapshot, and return the window's analysed articles."""
    store = inputs.create_store_copy(spark, data_dir)
    analyzer = inputs.load_analyzer(spark, data_dir)
    return analyze_window(
        store, run_day, analyzer, new_scratch_path(spark, "snapshot")
    ).articles


def snapshot_csv_round_trip(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Write the window's analysed articles to CSV and read them back, as a dashboard would receive them."""
    snapshot_path = new_scratch_path(spark, "snapshot")
    publish_snapshot(
        inputs.load_analyzer(spark, data_dir)(
            _read_window_articles(spark, data_dir, run_day)
        ),
        snapshot_path,
    )
    return read_snapshot(spark, snapshot_path)


def analyze_new_articles_only(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Analyse the window, load the feed, then run an incremental update. ``newly_analyzed`` flags rows it scored."""
    store = inputs.create_store_copy(spark, data_dir)
    analyzer = inputs.load_analyzer(spark, data_dir)
    table = get_analyzed_table(spark, new_scratch_table_name(spark, "analyzed"))
    table.write(
        analyzer(store.read_versions(get_window_days(run_day))), rebalance=False
    )
    load_items(
        read_table(spark, data_dir, "scraped_items"),
        store,
        new_scratch_path(spark, "quarantine"),
    )
    new_keys = analyze_window_incrementally(store, run_day, analyzer, table)
    patches = new_keys.withColumns({"was_due": lit(True), "newly_analyzed": lit(True)})
    flagged = patch_rows(
        table.read().withColumn("newly_analyzed", lit(False)),
        patches,
        {"was_due": ["newly_analyzed"]},
    )
    return flagged.select(
        *ARTICLE_KEY,
        "title",
        "push_count",
        "tokens",
        *SENTIMENT_COLUMNS,
        "newly_analyzed",
    )


def reanalyze_after_rule_change(
    spark: SparkSession, data_dir: str, cleaning: Cleaning = REVISED_CLEANING
) -> DataFrame:
    """Analyse all articles, apply new cleaning rules, and return the updated table with change flags and prior labels."""
    store = inputs.create_store_copy(spark, data_dir)
    table = inputs.create_analyzed_copy(spark, data_dir)
    changes = apply_cleaning_rules(
        store, replace(inputs.load_analyzer(spark, data_dir), cleaning=cleaning), table
    )
    joined = (
        table.read()
        .select(*ARTICLE_KEY, "clean_content", "tokens", *SENTIMENT_COLUMNS)
        .join(changes, ARTICLE_KEY, "left")
    )
    return joined.withColumn(
        "previous_label", coalesce("previous_label", "sentiment_label")
    ).fillna(False)


def daily_run(
    spark: SparkSession,
    data_dir: str,
    run_day: date = RUN_DAY,
    domains: tuple[str, ...] = DOMAINS,
) -> DataFrame:
    """Run the full daily pipeline (ingest, analyse, report, expire) and return the published trend panel."""
    locations = daily.Locations(
        archive=data_dir,
        stop_words=get_table_path(data_dir, "stopword_lines"),
        store=inputs.create_store_copy(spark, data_dir).table.name,
        quarantine=new_scratch_path(spark, "quarantine"),
        snapshot=new_scratch_path(spark, "snapshot"),
        panels=new_scratch_path(spark, "panels"),
        progress=new_scratch_path(spark, "progress"),
    )
    daily.run_day(
        spark, run_day, domains, inputs.load_analyzer(spark, data_dir), locations
    )
    return read_panel(spark, locations.panels, "trend")
