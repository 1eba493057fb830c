"""SparkSession builder and default configuration for the jobs."""

from pyspark.sql import SparkSession

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew detection uses compressed size, and rows that share a hot key compress unusually well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # The JVM and the Python worker both hold copies of each batch of pages or text, and larger batches are no faster.
    ARROW_BATCH_BYTES_KEY: "4m",
    # Each streaming micro-batch reuses more generated classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "boardmood", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master, memory and catalog come from ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SPARK_CONF | (settings or {}))
        .getOrCreate()
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to about 4 MB, unless the batch size is already configured.

    Spark's default is 16 times larger, which wastes memory because the JVM and the Python worker both hold copies.
    Call this at job startup. Operators never call it.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, DEFAULT_SPARK_CONF[ARROW_BATCH_BYTES_KEY])
