"""SparkSession helpers. The CLI and tests use the session built here, but the library works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Parquet stores statistics for microsecond timestamps, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression takes longer than planning most queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # By default Spark launches one listing task per directory, and task startup far outweighs the listing itself.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # A micro-batch generates more classes than the default codegen cache holds, and per-stream class loaders would
    # force them all to be recompiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "tickloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with ``settings`` overriding the library defaults. Cluster sizing is left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, whichever is larger."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        spark.sparkContext.defaultParallelism,
        int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")),
    )
