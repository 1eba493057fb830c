"""Train and save sentiment models, evaluated on a time-based holdout, and learn out-of-vocabulary words."""

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from boardmood.functions.dates import timestamp_ntz_literal
from boardmood.operators.cleaning import with_clean_content
from boardmood.operators.learning import (
    TokenWeightModel,
    get_latest_hand_labels,
    fit_token_weights,
    label_from_probability,
    with_model_tokens,
    predict_positive_probability,
    recall_by_class,
)
from boardmood.operators.new_words import learn_oov_words
from boardmood.operators.segmentation import Dictionary
from boardmood.operators.sentiment import (
    EMPTY_TEXT_PREDICTION,
    model_text,
    with_sentiment,
)
from boardmood.schemas import ARTICLE_KEY
from boardmood.scratch import materialize
from boardmood.sources.editions import Publication
from boardmood.sources.models import load_token_weights, save_token_weights

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingReport:
    """The saved model's predictions and per-class recall on the holdout set."""

    predictions: DataFrame
    recall: dict[str, float]


def _fit_and_persist_weights(
    examples: DataFrame, label_column: str, model_path: str
) -> DataFrame | None:
    save_token_weights(
        examples.sparkSession, fit_token_weights(examples, label_column), model_path
    )
    return load_token_weights(examples.sparkSession, model_path)


def train_on_hand_labels(
    articles: DataFrame,
    labels: DataFrame,
    dictionary: Dictionary,
    holdout_start: date,
    model_path: str,
) -> TrainingReport:
    """Train a forum-specific model on hand-labelled articles before ``holdout_start``, and score the holdout set."""
    hand_labels = get_latest_hand_labels(labels)
    is_training = col("table_day") < holdout_start
    examples = with_clean_content(
        articles.filter(is_training).join(hand_labels, ARTICLE_KEY)
    )
    tokens = with_model_tokens(
        examples.select(*ARTICLE_KEY, "hand_label", model_text().alias("model_text")),
        dictionary,
    )
    model = TokenWeightModel(
        _fit_and_persist_weights(tokens, "hand_label", model_path), dictionary
    )

    scored = with_sentiment(with_clean_content(articles.filter(~is_training)), model)
    predictions = materialize(
        scored.select(*ARTICLE_KEY, "sentiment_label", "sentiment_score"), "predictions"
    )
    evaluation_df = predictions.filter(
        col("sentiment_label") != EMPTY_TEXT_PREDICTION[0]
    ).join(hand_labels, ARTICLE_KEY)
    recall = recall_by_class(evaluation_df, "hand_label", "sentiment_label")
    log.info("Recall of the hand labels from %s on: %s", holdout_start, recall)
    return TrainingReport(predictions, recall)


def train_distilled_model(
    snapshot: DataFrame, holdout_start: datetime, model_path: str
) -> TrainingReport:
    """Fit token weights to an expensive model's labels on rows before ``holdout_start``, and label the holdout set."""
    is_training = col("created_at") < timestamp_ntz_literal(holdout_start)
    weights = _fit_and_persist_weights(
        snapshot.filter(is_training), "sentiment_label", model_path
    )

    scored = predict_positive_probability(
        snapshot.filter(~is_training), weights, ["row_id", "sentiment_label"]
    )
    predictions = materialize(
        scored.withColumn(
            "predicted_label", label_from_probability(col("positive_probability"))
        ),
        "predictions",
    )
    recall = recall_by_class(predictions, "sentiment_label", "predicted_label")
    log.info("Agreement with the labels from %s on: %s", holdout_start, recall)
    return TrainingReport(
        predictions.select("row_id", "predicted_label", "positive_probability"), recall
    )


def learn_words(articles: DataFrame, dictionary: Dictionary, output_path: str) -> None:
    """Learn out-of-vocabulary words from the stored articles and replace the word list at ``output_path``."""
    oov_words = learn_oov_words(with_clean_content(articles), dictionary)
    Publication.at(articles.sparkSession, output_path).publish(oov_words)
