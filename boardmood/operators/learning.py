"""Trains a sentiment model on labelled token lists, and evaluates models against labels.

The model is multinomial naive Bayes, stored as a ``(token, weight)`` table. Training is one aggregation and
scoring is one join, so the vocabulary needs no size limit. Integer sums keep the predicted labels deterministic.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    explode_outer,
    greatest,
    lit,
    log,
    log1p,
    max_by,
    rint,
    when,
)

from boardmood.functions.measures import NEGATIVE, POSITIVE
from boardmood.operators.hot_keys import lookup
from boardmood.operators.segmentation import Dictionary, with_tokens
from boardmood.operators.sentiment import verdict
from boardmood.schemas import ARTICLE_KEY, BIGINT, STRING, record
from boardmood.scratch import materialize

TOKEN_WEIGHTS = record(token=STRING, weight=BIGINT)
# Weights are fixed-point log-odds, in millionths.
WEIGHT_SCALE = 1_000_000
# Pseudo-count added to each token, split between the two classes in proportion to their total token counts.
SMOOTHING = 2
# Prior probability that a token is informative about sentiment.
INFORMATIVE_TOKEN_FRACTION = 0.05


def is_polar(label_col: str) -> Column:
    """Return whether a label column is exactly 'Positive' or 'Negative'."""
    return col(label_col).isin(POSITIVE, NEGATIVE)


def get_latest_hand_labels(labels: DataFrame) -> DataFrame:
    """Return each article's latest ``hand_label``. Articles whose latest label is not polar are dropped."""
    latest_labels = labels.groupBy(*ARTICLE_KEY).agg(
        max_by("hand_label", "label_id").alias("hand_label")
    )
    return latest_labels.filter(is_polar("hand_label"))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def fit_token_weights(examples: DataFrame, label_col: str) -> DataFrame | None:
    """Fit weights to the ``tokens`` of examples with a polar label. Return ``None`` if either class has no examples.

    Most words carry no sentiment, and their combined noise would outweigh the few that do. Each token's
    log-odds are therefore scaled by the probability that it is informative, estimated with the Bayesian
    information criterion (Schwarz, 1978). Class priors are uniform, regardless of class imbalance.
    """
    # Append one null sentinel token per example, so the same pass shows whether both classes are present.
    tokens = array_append(coalesce("tokens", array()), lit(None).cast("string"))
    occurrences = examples.filter(is_polar(label_col)).select(
        label_col, explode(tokens).alias("token")
    )
    class_counts = count_if(col(label_col) == POSITIVE).alias("p"), count_if(
        col(label_col) == NEGATIVE
    ).alias("n")
    token_counts = materialize(
        occurrences.groupBy("token").agg(*class_counts), "token_counts"
    )
    total_pos, total_neg = token_counts.select(F.sum("p"), F.sum("n")).first()
    if not total_pos or not total_neg:
        return None

    n_pos = col("p")
    n_neg = col("n")
    base_rate = total_pos / (total_pos + total_neg)
    smoothed_rate = (n_pos + SMOOTHING * base_rate) / (n_pos + n_neg + SMOOTHING)
    pos_log_ratio = log(smoothed_rate / base_rate)
    neg_log_ratio = log((1 - smoothed_rate) / (1 - base_rate))
    log_bayes_factor = (
        n_pos * pos_log_ratio
        + n_neg * neg_log_ratio
        - log1p((n_pos + n_neg) / SMOOTHING) / 2
    )
    informative_prob = _sigmoid(
        log_bayes_factor
        + log(lit(INFORMATIVE_TOKEN_FRACTION / (1 - INFORMATIVE_TOKEN_FRACTION)))
    )
    weight = rint(
        informative_prob * (pos_log_ratio - neg_log_ratio) * WEIGHT_SCALE
    ).cast("long")
    return token_counts.select("token", weight.alias("weight")).filter(
        col("token").isNotNull() & (col("weight") != 0)
    )


def predict_positive_probability(
    df: DataFrame, weights: DataFrame | None, key: Sequence[str]
) -> DataFrame:
    """Predict ``positive_probability`` per key from its ``tokens``. Defaults to 0.5 without weights or known tokens."""
    if weights is None:
        return df.select(*key, lit(0.5).alias("positive_probability"))
    weighted_tokens = lookup(
        df.select(*key, explode_outer("tokens").alias("token")),
        weights,
        "token",
        key,
        "left",
    )
    log_odds = coalesce(F.sum("weight"), lit(0)) / WEIGHT_SCALE
    return weighted_tokens.groupBy(*key).agg(
        _sigmoid(log_odds).alias("positive_probability")
    )


def label_from_probability(positive_probability: Column) -> Column:
    """Return 'Positive' if the probability is at least 0.5, otherwise 'Negative'."""
    return when(positive_probability >= 0.5, POSITIVE).otherwise(NEGATIVE)


def with_model_tokens(texts: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Tokenize ``model_text`` into a ``tokens`` column."""
    return with_tokens(
        texts.withColumn("clean_content", coalesce("model_text", lit(""))), dictionary
    )


@dataclass(frozen=True)
class TokenWeightModel:
    """Token-weight sentiment model for texts keyed by ``dictionary.key``. Without weights it abstains ('NEUTRAL')."""

    weights: DataFrame | None
    dictionary: Dictionary

    def predict(self, texts: DataFrame) -> DataFrame:
        if self.weights is None:
            return texts.withColumn("verdict", lit(None))
        key = list(self.dictionary.key)
        tokenized_texts = with_model_tokens(
            texts.select(*key, "model_text"), self.dictionary
        )
        non_null_texts = tokenized_texts.filter(col("model_text").isNotNull())
        positive_prob = col("positive_probability")
        predictions = predict_positive_probability(
            non_null_texts, self.weights, key
        ).select(
            *key,
            verdict(
                label_from_probability(positive_prob),
                greatest(positive_prob, 1 - positive_prob),
            ).alias("verdict"),
        )
        return texts.join(predictions, key, "left")


def compute_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count articles per ``hand_label`` and ``sentiment_label``, with share of the hand label and mean confidence."""
    cells = predictions.groupBy("hand_label", "sentiment_label").agg(
        count("*").alias("n_articles"), avg("sentiment_score").alias("mean_score")
    )
    share = col("n_articles") / F.sum("n_articles").over(
        Window.partitionBy("hand_label")
    )
    return cells.select(
        "hand_label",
        "sentiment_label",
        "n_articles",
        share.alias("share"),
        "mean_score",
    )


def recall_by_class(
    df: DataFrame, label_col: str, prediction_col: str
) -> dict[str, float]:
    """Return the recall for each polar class present in the true labels."""
    recall = avg((col(label_col) == col(prediction_col)).cast("int"))
    return dict(df.filter(is_polar(label_col)).groupBy(label_col).agg(recall).collect())
