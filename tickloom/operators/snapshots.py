"""Encoding and decoding of snapshots: the messages on the price topic, each a JSON array of ticks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from tickloom.functions.payloads import to_json_bytes, parse_snapshot, decode_utf8
from tickloom.operators.layers import drop_null_keys, with_parsed_timestamp
from tickloom.operators.selection import filter_timestamped
from tickloom.schemas import ARRIVAL_ORDER, MESSAGE_KEY, TICK_SCHEMA

HTTP_OK = 200


def is_publishable() -> Column:
    """Check whether a poll succeeded and returned a non-null, possibly empty, array of quotes."""
    return (col("status_code") == HTTP_OK) & col("quotes").isNotNull()


def encode_responses(responses: DataFrame) -> DataFrame:
    """Encode each successful poll as one message, preserving the order and all fields of its quotes."""
    return responses.filter(is_publishable()).select(
        "poll_id",
        col("polled_at").alias("timestamp"),
        size("quotes").alias("quote_count"),
        to_json_bytes("quotes").alias("value"),
    )


def reconstruct_snapshots(bronze: DataFrame) -> DataFrame:
    """Reconstruct the source messages from bronze rows, each with its ticks deduplicated and sorted.

    Duplicates are removed before the shuffle, so a group is no larger than its message however often it was ingested.
    """
    ticks = col("ticks")
    return (
        bronze.dropna(subset=MESSAGE_KEY)
        .groupBy("offset", "partition", "topic")
        .agg(
            F.min("kafka_timestamp").alias("kafka_timestamp"),
            sort_array(collect_set(struct(*TICK_SCHEMA.names))).alias("ticks"),
        )
        .select(
            *MESSAGE_KEY,
            "kafka_timestamp",
            size(ticks).alias("tick_count"),
            ticks["id"].alias("ids"),
            to_json_bytes(ticks).alias("value"),
        )
    )


def decode_messages(
    messages: DataFrame, tick_schema: StructType = TICK_SCHEMA
) -> DataFrame:
    """Explode each snapshot into one row per element, with the message metadata and the element's ``position``.

    A single object is treated as a one-element snapshot. A null element or an object without tick fields produces
    a row with null tick fields. A value that is not a valid snapshot produces no rows.
    """
    elements = parse_snapshot(decode_utf8("value"), tick_schema)
    return messages.select(
        *MESSAGE_KEY,
        col("timestamp").alias("kafka_timestamp"),
        posexplode(elements).alias("position", "tick"),
    ).select(*MESSAGE_KEY, "position", "kafka_timestamp", "tick.*")


def decode_valid_ticks(
    messages: DataFrame, tick_schema: StructType = TICK_SCHEMA
) -> DataFrame:
    """Decode messages, parse ``last_updated`` and keep the ticks with a non-null id and a valid timestamp."""
    return filter_timestamped(
        with_parsed_timestamp(drop_null_keys(decode_messages(messages, tick_schema)))
    )


def min_by_order_and_arrival(
    order_by: Sequence[Column], fields: Sequence[str]
) -> Column:
    """Aggregate decoded ticks to the ``fields`` of the minimum by ``order_by``, breaking ties by earliest arrival."""
    return min_by(struct(*fields), struct(*order_by, *ARRIVAL_ORDER))
