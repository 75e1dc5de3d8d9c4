"""Append ticks to a history and optionally trim it to the most recent ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from tickloom.operators.layers import with_parsed_timestamp
from tickloom.operators.snapshots import decode_messages, is_publishable
from tickloom.schemas import ARRIVAL_ORDER, TICK_SCHEMA

# Number of ticks shown by the live monitor, across all assets.
MONITOR_HISTORY_SIZE = 1000


def responses_to_ticks(responses: DataFrame) -> DataFrame:
    """Explode the quotes from successful polls into typed ticks, keeping all fields."""
    quotes = responses.filter(is_publishable()).select(explode("quotes").alias("quote"))
    return with_parsed_timestamp(
        quotes.filter(col("quote").isNotNull()).select("quote.*")
    )


def union_history(history: DataFrame, ticks: DataFrame) -> DataFrame:
    """Union ``history`` and ``ticks`` by column name, keeping duplicates and filling missing columns with null."""
    return history.unionByName(ticks, allowMissingColumns=True)


def get_latest_ticks(
    ticks: DataFrame,
    limit: int = MONITOR_HISTORY_SIZE,
    order_by: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Return the latest ``limit`` ticks across all assets."""
    return ticks.orderBy(*[desc(column) for column in order_by]).limit(limit)


def decode_latest_ticks(
    messages: DataFrame,
    limit: int = MONITOR_HISTORY_SIZE,
    schema: StructType = TICK_SCHEMA,
) -> DataFrame:
    """Return the latest ``limit`` ticks, decoding only the latest ``limit`` messages if they contain enough ticks."""
    latest_timestamps = (
        messages.select("timestamp").orderBy(desc("timestamp")).limit(limit)
    )
    (cutoff_micros,) = (
        latest_timestamps.agg(unix_micros(F.min("timestamp"))).fillna(0).first()
    )
    ticks = decode_messages(
        messages.filter(col("timestamp") >= timestamp_micros(lit(cutoff_micros))),
        schema,
    )
    return get_latest_ticks(
        ticks if ticks.count() >= limit else decode_messages(messages, schema), limit
    )
