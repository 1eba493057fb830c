"""Helpers for reading corpus tables, selecting the holdout split and locating tokenizer files."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from boardmood.session import limit_arrow_batch_size
from boardmood.sources.tables import get_table_path

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
NUM_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table, including any extra columns.

    Every built-in query starts here, so this also applies :func:`limit_arrow_batch_size` to the session.
    """
    limit_arrow_batch_size(spark)
    return spark.read.parquet(get_table_path(data_dir, name))


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout, whose labels are not used for training. Null ids are held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0, lit(True))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
