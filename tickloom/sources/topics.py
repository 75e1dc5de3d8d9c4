"""Sources and sinks for snapshot messages: a Kafka topic, or a directory of files with the same columns."""

from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.schemas import (
    BINARY,
    TIMESTAMP,
    LONG,
    MESSAGE_SCHEMA,
    STRING,
    build_schema,
)
from tickloom.sources.locations import Location

# Per-core micro-batch size limits when processing a backlog. Each message is about 1 KB.
BATCH_BYTES_PER_CORE = 128 * 2**20
_BATCH_MESSAGES_PER_CORE = 100_000

# Files may store the partition column as an int (as in Kafka) or a long (as in bronze).
_STORED_MESSAGE_SCHEMA = build_schema(
    topic=STRING, partition=LONG, offset=LONG, timestamp=TIMESTAMP, value=BINARY
)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. ``options`` are passed to Spark's Kafka connector, which must be on the classpath."""

    servers: str
    name: str
    options: Mapping[str, str] | None = None

    in_offset_order = True

    def read_options(self, spark: SparkSession) -> dict[str, str]:
        """Return options that start new consumers at the earliest offset, with bounded batches split over all cores."""
        num_cores = spark.sparkContext.defaultParallelism
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": str(num_cores),
            "maxOffsetsPerTrigger": str(num_cores * _BATCH_MESSAGES_PER_CORE),
            **(self.options or {}),
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **(self.options or {}),
        }

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch DataFrame."""
        return (
            spark.read.format("kafka")
            .options(**self.read_options(spark))
            .load()
            .select(MESSAGE_SCHEMA.names)
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read retained and new messages as a streaming DataFrame."""
        return (
            spark.readStream.format("kafka")
            .options(**self.read_options(spark))
            .load()
            .select(MESSAGE_SCHEMA.names)
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish each row's ``value`` without a message key."""
        messages.select("value").write.format("kafka").options(
            **self.write_options()
        ).save()


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by a file or an append-only directory. ``options`` are passed to Spark's file source and sink.

    Set ``in_offset_order`` only if, within each partition, offsets never decrease from older files to newer ones.
    """

    path: str
    format: str = "parquet"
    options: Mapping[str, str] | None = None
    in_offset_order: bool = False

    @property
    def name(self) -> str:
        return PurePosixPath(self.path).name

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all stored messages as a batch DataFrame."""
        return _as_messages(
            spark.read.load(
                self.path, self.format, _STORED_MESSAGE_SCHEMA, **(self.options or {})
            )
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read stored and new messages as a streaming DataFrame, oldest file first."""
        options = dict(self.options or {})
        if "maxFilesPerTrigger" not in options:
            options.setdefault(
                "maxBytesPerTrigger",
                str(spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE),
            )
        path = self.path
        if Location(spark, path).is_file():
            # The streaming file source requires a directory or glob, so use a glob that matches only this file.
            parent, sep, file_name = path.rpartition("/")
            path = f"{parent}{sep}{{{file_name}}}"
        return _as_messages(
            spark.readStream.load(path, self.format, _STORED_MESSAGE_SCHEMA, **options)
        )

    def publish(self, messages: DataFrame) -> None:
        """Append the messages, writing all columns rather than just ``value``."""
        messages.write.save(self.path, self.format, "append", **(self.options or {}))


Topic = KafkaTopic | FileTopic


def _as_messages(df: DataFrame) -> DataFrame:
    return df.withColumn("partition", col("partition").cast("int"))
