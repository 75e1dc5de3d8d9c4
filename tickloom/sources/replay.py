"""Simulate a live topic by replaying stored messages in multiple micro-batches, capped at the default batch size."""

from collections.abc import Iterator
from dataclasses import replace
from math import ceil

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    octet_length,
    percentile_approx,
    size,
    unix_micros,
)

from tickloom.schemas import MESSAGE_KEY
from tickloom.sources.locations import Location
from tickloom.sources.scratch import create_scratch_folder
from tickloom.sources.topics import BATCH_BYTES_PER_CORE, FileTopic

# Target bytes per sort task. Measured uncompressed, since stored messages compress by a factor of ten or more.
_TASK_BYTES = 32 * 2**20
_ENVELOPE_BYTES = 64


def split_into_batches(spark: SparkSession, topic: FileTopic) -> FileTopic:
    """Return the topic with batches capped at about half its size. It is read in place unless it is a single file."""
    messages = topic.read(spark)
    if len(messages.inputFiles()) < 2:
        topic = FileTopic(
            create_scratch_folder(spark),
            options={"maxRecordsPerFile": str(ceil(messages.count() / 2))},
        )
        topic.publish(messages)
    default_bytes = spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE
    half_topic_bytes = Location(spark, topic.path).size() // 2
    return replace(
        topic,
        options={
            "maxBytesPerTrigger": str(max(1, min(default_bytes, half_topic_bytes)))
        },
    )


def replay_in_arrival_order(
    spark: SparkSession, topic: FileTopic, path: str, batches: int = 2
) -> Iterator[FileTopic]:
    """Replay messages oldest first to a new topic at ``path`` in ``batches`` or more batches, yielding it after each.

    A consumer that drains the topic after every yield receives each batch as one micro-batch. Messages with the same
    timestamp stay in the same batch. Data is sorted and written in chunks of a fixed size, regardless of batch size.
    """
    messages = topic.read(spark)
    arrival_time = unix_micros("timestamp")
    message_bytes = coalesce(octet_length("value"), lit(0)) + _ENVELOPE_BYTES
    total_bytes, end_times = messages.agg(
        F.sum(message_bytes),
        percentile_approx(arrival_time, _plan_replay_fractions(spark, topic, batches)),
    ).first()
    boundaries = sorted(set(end_times or []))[:-1]
    batch_index_col = size(
        F.filter(
            lit(boundaries).cast("array<long>"),
            lambda boundary: boundary < arrival_time,
        )
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, ceil((total_bytes or 0) / _TASK_BYTES)
    )

    output_dir = Location(spark, path)
    # Spark's file source ignores directories whose names start with an underscore.
    staging_dir = output_dir / "_waiting"
    partitioned_df = messages.repartitionByRange(
        num_partitions, "timestamp", *MESSAGE_KEY
    )
    partitioned_df.withColumn("release", batch_index_col).write.partitionBy(
        "release"
    ).parquet(staging_dir.path)
    for batch_index in range(len(boundaries) + 1):
        batch_dir = staging_dir / f"release={batch_index}"
        file_names = batch_dir.names("part-*")
        for name in file_names:
            # Add a prefix to avoid collisions: a task that spans a boundary uses the same file name in both batches.
            (batch_dir / name).rename(output_dir / f"release-{batch_index}-{name}")
        yield FileTopic(
            path, options={"maxFilesPerTrigger": str(max(1, len(file_names)))}
        )


def _plan_replay_fractions(
    spark: SparkSession, topic: FileTopic, batches: int
) -> list[float]:
    """Return cumulative fractions that split the topic into ``batches`` or more batches of at most the default size."""
    num_chunks = max(
        batches, ceil(Location(spark, topic.path).size() / BATCH_BYTES_PER_CORE)
    )
    chunks_per_batch = min(spark.sparkContext.defaultParallelism, num_chunks // batches)
    return [
        min(1.0, (start + chunks_per_batch) / num_chunks)
        for start in range(0, num_chunks, chunks_per_batch)
    ]
