"""Backfill of rows missing from the raw folder because of lost batches, missing files or truncated lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from tickloom.operators.layers import with_load_timestamp
from tickloom.operators.snapshots import decode_messages
from tickloom.schemas import MESSAGE_KEY, TICK_SCHEMA
from tickloom.sources.raw import RawFolder
from tickloom.sources.scratch import materialized

_COMPARISON_COLUMNS = [*MESSAGE_KEY, *TICK_SCHEMA.names]


def repair_landing(messages: DataFrame, raw: RawFolder) -> DataFrame:
    """Backfills the raw folder's missing ticks from the retained ``messages``, and returns them from the new files.

    Only messages within their partition's landed offset range are checked; later ones are left to the landing stream.
    Ticks are compared by content and occurrence count, so a duplicate line cannot mask a missing one. The repair is
    append-only and idempotent, even after an interrupted run.
    """
    partition_keys = ["topic", "partition"]
    with materialized(
        raw.rows().dropna(subset=MESSAGE_KEY).select(_COMPARISON_COLUMNS)
    ) as landed:
        offset_ranges = landed.groupBy(partition_keys).agg(
            F.min("offset").alias("first"), F.max("offset").alias("last")
        )
        with materialized(offset_ranges) as materialized_ranges:
            messages_in_range = messages.join(
                materialized_ranges, partition_keys
            ).filter(col("offset").between(col("first"), col("last")))
            return raw.add(
                with_load_timestamp(
                    _find_missing_rows(decode_messages(messages_in_range), landed),
                    "ingested_at",
                )
            )


def _find_missing_rows(expected: DataFrame, landed: DataFrame) -> DataFrame:
    weighted_expected = expected.withColumn("owed", lit(1))
    weighted_landed = landed.withColumn("owed", lit(-1))
    grouped = weighted_expected.unionByName(
        weighted_landed, allowMissingColumns=True
    ).groupBy(_COMPARISON_COLUMNS)
    count_diffs = grouped.agg(
        F.sum("owed").alias("owed"), F.max("kafka_timestamp").alias("kafka_timestamp")
    )
    return count_diffs.filter("owed > 0").withColumn(
        "copy", explode(sequence(lit(1), "owed"))
    )
