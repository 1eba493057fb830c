"""Cleans article bodies and reports the impact of each cleaning rule."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    octet_length,
)

from boardmood.functions.text import (
    Cleaning,
    signature,
    strip_signature,
    trim_whitespace,
)

RULE_NAMES = list(Cleaning().rules())
# Intermediate columns holding the text before cleaning and after each rule.
STAGE_COLUMNS = ["before_cleaning", *(f"after_{name}" for name in RULE_NAMES)]


def _with_cleaning_stages(
    articles_df: DataFrame, cleaning_config: Cleaning
) -> DataFrame:
    stages_df = articles_df.withColumn(STAGE_COLUMNS[0], coalesce("content", lit("")))
    for rule, (before_col, after_col) in zip(
        cleaning_config.rules().values(), pairwise(STAGE_COLUMNS)
    ):
        stages_df = stages_df.withColumn(
            after_col, rule.apply(col(before_col), col("content"))
        )
    return stages_df.withColumn(
        "clean_content", trim_whitespace(col(STAGE_COLUMNS[-1]))
    )


def with_clean_content(
    articles_df: DataFrame, cleaning_config: Cleaning = Cleaning()
) -> DataFrame:
    """Add ``clean_content``, the input to tokenization and scoring. It is never null."""
    return _with_cleaning_stages(articles_df, cleaning_config).drop(*STAGE_COLUMNS)


def split_signature(articles_df: DataFrame) -> DataFrame:
    """Add ``body`` and ``signature``. Joining them with a newline reconstructs the content."""
    content = coalesce("content", lit(""))
    return articles_df.withColumns(
        {"body": strip_signature(content), "signature": signature(content)}
    )


def summarize_cleaning_impact(
    articles_df: DataFrame,
    by: str = "table_day",
    cleaning_config: Cleaning = Cleaning(),
) -> DataFrame:
    """Per group, count the articles changed by each rule, the articles left empty, and the characters before and after."""
    # Rules only delete text, so comparing lengths is enough to detect a change.
    changed_counts = [
        count_if(octet_length(after_col) < octet_length(before_col)).alias(f"n_{name}")
        for name, (before_col, after_col) in zip(RULE_NAMES, pairwise(STAGE_COLUMNS))
    ]
    return (
        _with_cleaning_stages(articles_df, cleaning_config)
        .withColumn("chars_after", length("clean_content"))
        .groupBy(by)
        .agg(
            count("*").alias("n_articles"),
            *changed_counts,
            count_if(col("chars_after") == 0).alias("n_empty"),
            F.sum(length(STAGE_COLUMNS[0])).alias("chars_before"),
            F.sum("chars_after").alias("chars_after"),
        )
    )
