"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The data directory contains the Parquet tables in :data:`boardmood.schemas.INPUT_TABLES` and is never modified.
Queries that run a job are dry runs: they use a copy of the store and write their outputs to scratch space.

The ``*_sql`` modules provide equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
