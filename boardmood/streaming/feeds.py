"""Parquet file stream sources and shared helpers for running streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from boardmood.scratch import new_scratch_path

REFRESH_INTERVAL = "60 seconds"
REPLAY_BATCHES = 3
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Keep state on executor disks and checkpoint only the changes made by each micro-batch.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHandler = Callable[[DataFrame, int], object]


def read_feed(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files as a stream."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(input_dir)


def replay_as_stream(df: DataFrame, num_batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay a static DataFrame as unordered micro-batches, to run historical data through streaming code."""
    spark = df.sparkSession
    staging_dir = new_scratch_path(spark, "feed")
    files_per_batch = max(1, df.rdd.getNumPartitions())
    df.repartition(num_batches * files_per_batch).write.parquet(staging_dir)
    return read_feed(spark, staging_dir, df.schema, files_per_batch)


@dataclass(frozen=True)
class StreamRun:
    """Run settings for a streaming query: its checkpoint location and whether it keeps running once caught up.

    Restarting with the same ``checkpoint`` resumes the query. An interrupted micro-batch is then redelivered,
    so every batch handler in this package is idempotent.

    The number of state partitions is fixed on the first start, and each partition writes a file per micro-batch.
    Unless ``state_partitions`` is set, small state uses one partition per core and growing state uses the session's
    number of shuffle partitions.
    """

    checkpoint: str
    continuous: bool = False
    state_partitions: int | None = None

    def start(
        self, stream_df: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with each micro-batch and its batch ID."""
        trigger = (
            {"processingTime": REFRESH_INTERVAL}
            if self.continuous
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(mode).option(
            "checkpointLocation", self.checkpoint
        )
        return writer.trigger(**trigger).foreachBatch(handler).start()

    def start_counting(
        self, agg_df: DataFrame, handler: BatchHandler, mode: str, grows: bool = False
    ) -> StreamingQuery:
        """Start a streaming aggregation. Set ``grows`` if state grows with the data, to keep it off-heap in RocksDB."""
        spark = agg_df.sparkSession
        default_partitions = (
            spark.conf.get(SHUFFLE_PARTITIONS_KEY)
            if grows
            else spark.sparkContext.defaultParallelism
        )
        overrides = {
            SHUFFLE_PARTITIONS_KEY: self.state_partitions or default_partitions
        } | (ROCKSDB_STATE_STORE_CONF if grows else {})
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        # A query captures the session config when it starts, so the overrides can be reverted right afterwards.
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            return self.start(agg_df, handler, mode)
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
