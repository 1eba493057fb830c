"""Tests for the Bloom filter that prefilters a scan against a list of keys."""

import re

from pyspark.sql.functions import col, sha2

from boardmood.operators import sieves
from tests.support import get_query_plan


def test_bloom_filter_excludes_most_unmatched_rows_without_shuffling_them(
    spark, monkeypatch
):
    monkeypatch.setattr(sieves, "SIEVE_WORDS", 1024)
    candidates_df, unmatched_df = sieves.split_by_bloom_filter(
        spark.range(40_960), col("id"), spark.range(0, 40_960, 10)
    )
    candidate_ids = {row.id for row in candidates_df.collect()}
    assert (
        candidate_ids >= set(range(0, 40_960, 10))
        and len(candidate_ids) < 4096 + 0.02 * 40_960
    )
    assert unmatched_df.count() == 40_960 - len(candidate_ids)
    assert set(
        re.findall(
            r"hashpartitioning\(([a-z]+)",
            get_query_plan(candidates_df) + get_query_plan(unmatched_df),
        )
    ) == {"word"}


def test_expensive_key_expression_is_evaluated_once(spark):
    df = spark.range(100).select(sha2(col("id").cast("string"), 256).alias("digest"))
    candidates_df, _ = sieves.split_by_bloom_filter(
        df, col("digest"), spark.createDataFrame(df.take(3))
    )
    assert (
        candidates_df.columns == ["digest"]
        and candidates_df.count() == 3
        and get_query_plan(candidates_df).count("sha2(") == 1
    )
