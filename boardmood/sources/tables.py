"""Readers for Parquet inputs, which always use the declared schemas."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from boardmood.files import exists
from boardmood.schemas import INPUT_TABLES

MAX_SHARDS = 4


def get_table_path(data_dir: str, name: str) -> str:
    """Return the file or directory path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from the data directory."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(get_table_path(data_dir, name))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def read_parquet_if_exists(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Read Parquet data, or return an empty DataFrame if the location does not exist."""
    return (
        spark.read.schema(schema).parquet(location)
        if exists(spark, location)
        else create_empty_df(spark, schema)
    )


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has fewer than half as many partitions as there are cores.

    Use this before expensive per-row work. A large input already has enough partitions and is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() < num_cores else df
    )


def shard_scan(df: DataFrame, key: str) -> DataFrame:
    """Like :func:`repartition_if_needed`, but for data that is cheaper to re-read than to shuffle.

    Up to ``MAX_SHARDS`` tasks read each split in parallel, each keeping one hash bucket of ``key``. No rows are lost.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_shards = min(num_cores // max(df.rdd.getNumPartitions(), 1), MAX_SHARDS)
    shards = [
        df.filter(f"pmod(hash({key}), {num_shards}) = {shard_id}")
        for shard_id in range(num_shards)
    ]
    return reduce(DataFrame.union, shards) if num_shards > 1 else df
