"""Helpers for tracking how many rows a job reads and which RDDs it leaves cached."""

from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf


def with_read_counter(
    df: DataFrame, accumulator: Accumulator, column: str = "line"
) -> DataFrame:
    """Add a pass-through filter on ``column`` that increments ``accumulator`` each time a row is read from its file."""

    @udf("boolean")
    def count_read(value):
        accumulator.add(1)
        return True

    return df.filter(count_read(column))


def cached_ids(spark: SparkSession) -> set[int]:
    """Return the ids of all RDDs the application has persisted, in memory or on disk."""
    return set(spark.sparkContext._jsc.getPersistentRDDs())
