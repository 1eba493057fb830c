"""Load sentiment models and segmenters from files or optional packages."""

from collections.abc import Callable, Iterable
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index

from boardmood.files import exists
from boardmood.kernels.classifiers import (
    load_onnx_classifier,
    load_transformers_classifier,
)
from boardmood.operators.learning import TOKEN_WEIGHTS, TokenWeightModel
from boardmood.operators.new_words import build_statistical_segmenter
from boardmood.operators.segmentation import (
    Dictionary,
    Segmenter,
    SegmenterLoader,
    with_most_probable_tokens,
    with_external_tokens,
    with_tokens,
)
from boardmood.operators.sentiment import PythonModel, SentimentModel, build_cue_model
from boardmood.schemas import SENTIMENT_CUES, WORD_FREQUENCIES
from boardmood.sources.editions import Publication

ONNX_FILES = ("model.onnx", "tokenizer.json", "config.json")
# Maximum size of an ONNX file. A base-sized transformer is about a fifth of this.
MAX_MODEL_BYTES = 2**31 - 1


def load_onnx_model(
    spark: SparkSession, model_dir: str, batch_size: int = 32
) -> PythonModel:
    """Load a pretrained text classifier from an ONNX export directory on any storage that Spark can read."""
    files_df = spark.read.format("binaryFile").load(
        [f"{model_dir}/{name}" for name in ONNX_FILES]
    )
    if files_df.select(F.sum("length")).first()[0] > MAX_MODEL_BYTES:
        raise ValueError(
            f"The model in {model_dir} is too large to broadcast; give PythonModel a loader for it."
        )
    contents = dict(
        files_df.select(substring_index("path", "/", -1), "content").collect()
    )
    broadcast_contents = spark.sparkContext.broadcast(contents)
    return PythonModel(
        lambda: load_onnx_classifier(broadcast_contents.value), batch_size
    )


def load_transformers_model(name_or_path: str, batch_size: int = 32) -> PythonModel:
    """Load a pretrained Hugging Face text classifier. Every executor must be able to resolve ``name_or_path``."""
    return PythonModel(lambda: load_transformers_classifier(name_or_path), batch_size)


def create_jieba_loader() -> SegmenterLoader:
    """Create a segmenter loader for the optional ``jieba`` package, whose HMM also finds out-of-vocabulary words."""

    def load(
        entries: list[tuple[str, int | None]], total_freq: int
    ) -> Callable[[str], Iterable[str]]:
        import jieba

        segmenter = jieba.Tokenizer()
        segmenter.initialize()
        # Adding a word changes jieba's total and its suggested frequencies, so compute both up front.
        combined_total = segmenter.total + total_freq
        for word, freq in [
            (word, freq or segmenter.suggest_freq(word)) for word, freq in entries
        ]:
            segmenter.add_word(word, freq)
        segmenter.total = combined_total
        return segmenter.cut

    return load


def load_segmenter(spark: SparkSession, spec: str) -> Segmenter:
    """Load the segmenter for ``spec``: ``longest``, ``probable``, ``jieba`` or ``learned:FOLDER`` (a saved word list).

    ``python:MODULE:LOADER`` selects a custom ``SegmenterLoader``. The module must be importable on the executors.
    """
    match spec.split(":", 1):
        case ["longest"]:
            return with_tokens
        case ["probable"]:
            return lambda articles, dictionary: with_most_probable_tokens(
                articles, dictionary
            ).drop("log_prob")
        case ["jieba"]:
            return lambda articles, dictionary: with_external_tokens(
                articles, dictionary, create_jieba_loader()
            )
        case ["learned", location]:
            if Publication(spark, location).current() is None:
                raise FileNotFoundError(f"No word list has been saved at {location}.")
            return build_statistical_segmenter(
                Publication(spark, location).read(WORD_FREQUENCIES)
            )
        case ["python", name]:
            loader = resolve_name(name)
            return lambda articles, dictionary: with_external_tokens(
                articles, dictionary, loader
            )
    raise ValueError(
        f"{spec!r} is none of longest, probable, jieba, learned:FOLDER and python:MODULE:LOADER."
    )


def save_token_weights(
    spark: SparkSession, weights: DataFrame | None, location: str
) -> None:
    """Publish a new version of the learned model. ``None`` records that a class had no training examples."""
    with Publication.at(spark, location).new_edition() as version_dir:
        if weights is not None:
            weights.write.parquet(f"{version_dir}/weights")


def load_token_weights(spark: SparkSession, location: str) -> DataFrame | None:
    """Load the weights most recently saved by :func:`save_token_weights`."""
    version_dir = Publication(spark, location).current()
    if version_dir is None:
        raise FileNotFoundError(f"No model has been saved at {location}.")
    weights_path = f"{version_dir}/weights"
    return (
        spark.read.schema(TOKEN_WEIGHTS).parquet(weights_path)
        if exists(spark, weights_path)
        else None
    )


def load_model(
    spark: SparkSession, spec: str, dictionary: Dictionary
) -> SentimentModel:
    """Load the model for ``spec``: ``cues:PARQUET``, ``learned:FOLDER``, ``onnx:FOLDER`` or ``transformers:NAME``.

    The first two expect texts that have the dictionary's key. ``python:MODULE:LOADER`` selects a custom ``load``
    function for a :class:`PythonModel`. The module must be importable on the executors.
    """
    match spec.split(":", 1):
        case ["cues", location]:
            return build_cue_model(
                spark.read.schema(SENTIMENT_CUES).parquet(location), dictionary.key
            )
        case ["learned", location]:
            return TokenWeightModel(load_token_weights(spark, location), dictionary)
        case ["onnx", location]:
            return load_onnx_model(spark, location)
        case ["transformers", name]:
            return load_transformers_model(name)
        case ["python", name]:
            return PythonModel(resolve_name(name))
    raise ValueError(
        f"{spec!r} does not start with cues:, learned:, onnx:, transformers: or python:"
    )
