"""Adds a sentiment label and confidence score to articles using a pluggable model."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    nullif,
    size,
    struct,
    substring,
    when,
)

from boardmood.functions.measures import NEGATIVE, POSITIVE
from boardmood.kernels.classifiers import (
    ERROR_PREDICTION,
    Classifier,
    classify_in_batches,
    load_cue_classifier,
)
from boardmood.kernels.per_worker import cache_per_worker
from boardmood.operators.lexicons import collect_if_small, with_matched_words
from boardmood.schemas import ARTICLE_KEY

# The cleaned body is truncated to this many code points to fit a transformer's 512-token limit.
MAX_MODEL_INPUT_LENGTH = 300
EMPTY_TEXT_PREDICTION = ("NEUTRAL", 0.5)
CUE_EFFECTS = ("positive", "negative", "fail")


class SentimentModel(Protocol):
    """Interface for models that classify a DataFrame of texts."""

    def predict(self, texts: DataFrame) -> DataFrame:
        """Add the prediction for ``model_text`` as ``verdict``, a ``(label, score)`` struct; null for null text."""


def verdict(label: Column | str, score: Column | float) -> Column:
    """Build the prediction struct that :meth:`SentimentModel.predict` adds."""
    return struct(lit(label).alias("label"), lit(score).alias("score"))


def model_text() -> Column:
    """Return ``clean_content`` truncated to the model input limit, or null if it is empty."""
    return nullif(substring("clean_content", 1, MAX_MODEL_INPUT_LENGTH), lit(""))


def with_sentiment(articles: DataFrame, model: SentimentModel) -> DataFrame:
    """Add ``sentiment_label`` and ``sentiment_score``. Articles without text default to 'NEUTRAL' with score 0.5."""
    scored = model.predict(articles.withColumn("model_text", model_text()))
    prediction = coalesce("verdict", verdict(*EMPTY_TEXT_PREDICTION))
    return scored.select(
        *articles.columns,
        prediction["label"].alias("sentiment_label"),
        prediction["score"].alias("sentiment_score")
    )


@dataclass(frozen=True)
class PythonModel:
    """A model that runs batch inference in Python workers. Each worker calls ``load`` once per job.

    A load failure fails the job. An inference failure affects only that text, which gets 'ERROR' with score 0.0.
    """

    load: Callable[[], Classifier]
    batch_size: int = 32

    def predict(self, texts: DataFrame) -> DataFrame:
        get_classifier = cache_per_worker(texts.sparkSession, self.load)
        batch_size = self.batch_size
        prediction_type = pa.struct([("label", pa.string()), ("score", pa.float64())])

        @arrow_udf("struct<label: string, score: double>")
        def classify(batch: pa.Array) -> pa.Array:
            return pa.array(
                classify_in_batches(get_classifier(), batch.to_pylist(), batch_size),
                prediction_type,
            )

        # Mark as nondeterministic, or Spark inlines the UDF into later filters and runs inference twice.
        return texts.withColumn("verdict", classify.asNondeterministic()("model_text"))


@dataclass(frozen=True)
class JoinedCueModel:
    """Join-based cue model for a ``(word, effect)`` lexicon that is too large to broadcast."""

    cues: DataFrame
    key: Sequence[str]

    def predict(self, texts: DataFrame) -> DataFrame:
        effects = coalesce("words_found.effect", array())
        n_positive, n_negative, n_fail = (
            size(effects) - size(array_remove(effects, effect))
            for effect in CUE_EFFECTS
        )
        majority_vote = verdict(
            when(n_positive >= n_negative, POSITIVE).otherwise(NEGATIVE),
            (greatest(n_positive, n_negative) + 1) / (n_positive + n_negative + 2),
        )
        prediction = when(n_fail > 0, verdict(*ERROR_PREDICTION)).when(
            col("model_text").isNotNull(), majority_vote
        )
        return with_matched_words(texts, "model_text", self.cues, self.key).withColumn(
            "verdict", prediction
        )


def build_cue_model(
    cues: DataFrame, key: Sequence[str] = ARTICLE_KEY
) -> SentimentModel:
    """Build a lexicon model from ``(cue, effect)`` rows that predicts the polarity with more distinct cues in a text.

    Ties are positive. The score is the predicted polarity's smoothed share of the cues; a 'fail' cue yields an error.
    ``key`` uniquely identifies each text when the cues are too large to broadcast and must be joined instead.
    """
    valid_cues = cues.filter(
        (col("cue") != "") & col("effect").isin(*CUE_EFFECTS)
    ).select("cue", "effect")
    table = collect_if_small(valid_cues)
    if table is None:
        return JoinedCueModel(valid_cues.withColumnRenamed("cue", "word"), key)
    effects = cues.sparkSession.sparkContext.broadcast(
        dict(zip(table["cue"].to_pylist(), table["effect"].to_pylist()))
    )
    return PythonModel(lambda: load_cue_classifier(effects.value), batch_size=16)
