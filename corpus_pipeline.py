"""Pipeline that converts raw documents to token ids for training: filter, deduplicate, decontaminate and encode.

Each stage consumes the previous stage's output. All but the last preserve their input columns.
Each result is checkpointed as Parquet in shared scratch storage, so losing an executor never recomputes an earlier
stage. All stages accept nulls, duplicate rows and empty tables; see each stage's docstring for how they are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from boardmood.llm.batches import temp_column_name
from boardmood.llm.decontamination import drop_contaminated
from boardmood.llm.inputs import (
    SENTENCEPIECE_MODEL_FILE,
    read_corpus_table,
    get_tokenizer_path,
)
from boardmood.llm.language import fit_language_filters, filter_by_language
from boardmood.llm.near_duplicates import drop_near_duplicates
from boardmood.llm.passages import remove_passages
from boardmood.llm.pieces import PieceModel, encode_pieces
from boardmood.llm.steps import checkpoint_step
from boardmood.session import build_session, limit_arrow_batch_size


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a filter per ``lang`` and keep texts that fit some language at least half as well as its typical texts.

    Null texts and texts without letters are dropped, as are all rows if there is no labeled training data. Ids are
    ignored, a text cannot pass on the strength of its own ``lang`` label, and duplicate rows get the same result.
    """
    limit_arrow_batch_size(spark)
    return filter_by_language(docs, fit_language_filters(docs, corroborated=True))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8.

    Rows with the same id and text are deduplicated. Rows with a null id or no words are never clustered and are kept.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and drop documents left empty.

    ``n_chars`` is updated to the new length. Rows with a null id and null, empty or short texts are unchanged;
    duplicate rows get the same result.
    """
    limit_arrow_batch_size(spark)
    removed_col = temp_column_name()
    is_modified = size(removed_col) > 0
    deduplicated = remove_passages(docs, report=removed_col).filter(
        ~is_modified | (col("text") != "")
    )
    if "n_chars" in docs.columns:
        deduplicated = deduplicated.withColumn(
            "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
        )
    return deduplicated.drop(removed_col)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text covers at least half of a ``benchmark`` item in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text, adding ``piece_ids``, ``n_pieces`` and ``round_trip``. Null and empty texts have no pieces."""
    limit_arrow_batch_size(spark)
    return encode_pieces(
        docs, PieceModel.load(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)), verify=True
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sentence_pieces", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_step(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into piece ids for training."
    )
    parser.add_argument(
        "data_dir", help="folder with the Parquet tables documents and benchmark"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        "boardmood corpus pipeline"
    )
    run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
