"""Shared fixtures for the corpus tests."""

import os

import pyarrow.parquet as pq
import pytest

from boardmood.llm import joins
from boardmood.operators import hot_keys


@pytest.fixture(scope="session")
def sample_docs(sample_dir):
    return pq.read_table(os.path.join(sample_dir, "documents.parquet")).to_pylist()


@pytest.fixture(scope="session")
def sample_quality(sample_dir):
    labels = pq.read_table(os.path.join(sample_dir, "labels.parquet")).to_pylist()
    return {label["doc_id"]: label["quality"] for label in labels}


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-table code paths by disabling broadcast joins and lowering the hot-key salting threshold."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", -1)
    monkeypatch.setattr(hot_keys, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(hot_keys, "ROWS_PER_SALT", 10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
