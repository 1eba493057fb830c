"""Load the dictionary and stop-word list from manually maintained UTF-8 text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from boardmood.files import exists
from boardmood.operators.lexicons import parse_dictionary, parse_stop_words
from boardmood.schemas import FILE_LINES
from boardmood.sources.tables import create_empty_df


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read ``(line_no, line_text)`` rows from a text file or from a ``.parquet`` table with those columns.

    For a text file, line numbers increase in file order but are not necessarily consecutive.
    """
    if location.rstrip("/").endswith(".parquet"):
        return spark.read.schema(FILE_LINES).parquet(location)
    # A split of n bytes has at most n + 1 lines, so doubling its offset keeps line numbers unique across splits.
    lines = spark.read.text(location)
    row_in_split = monotonically_increasing_id() % 2**33
    line_no = 2 * col("_metadata.file_block_start") + row_in_split
    return lines.select(line_no.alias("line_no"), col("value").alias("line_text"))


def load_dictionary(spark: SparkSession, location: str) -> DataFrame:
    """Load ``(word, freq)`` entries from a dictionary file."""
    return parse_dictionary(read_lines(spark, location))


def load_stop_words(spark: SparkSession, location: str) -> DataFrame:
    """Load ``word`` rows from a stop-word file. Return an empty DataFrame if the file is missing."""
    return parse_stop_words(
        read_lines(spark, location)
        if exists(spark, location)
        else create_empty_df(spark, FILE_LINES)
    )
