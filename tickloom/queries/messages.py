"""Queries for publishing, decoding and auditing snapshot messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.operators.audits import (
    profile_payload_fields,
    count_poll_outcomes_by_hour,
)
from tickloom.operators.history import decode_latest_ticks
from tickloom.operators.snapshots import decode_messages
from tickloom.plans.lake import Lake
from tickloom.plans.messages import publish_responses, quarantine, republish_bronze
from tickloom.queries import sql_parts as sql
from tickloom.sources.archive import Archive
from tickloom.sources.scratch import create_scratch_folder
from tickloom.sources.topics import FileTopic


def poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count polls by hour and outcome to distinguish market API errors and timeouts from topic failures."""
    return count_poll_outcomes_by_hour(Archive(spark, data_dir).responses())


POLL_OUTCOMES_SQL = """
    SELECT strftime(timezone('UTC', polled_at), '%Y-%m-%d %H') AS date_hour_ref, count(*) AS polls,
           count(r.quotes) FILTER (status_code = 200) AS published, count(*) FILTER (status_code <> 200) AS refused,
           count(*) - count(status_code) AS timed_out,
           coalesce(sum(len(r.quotes)) FILTER (status_code = 200), 0)::BIGINT AS quotes
    FROM api_responses r GROUP BY date_hour_ref
"""


def publish_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each successful poll as one JSON message and return the published messages."""
    topic = FileTopic(create_scratch_folder(spark))
    publish_responses(Archive(spark, data_dir).responses(), topic)
    return _read_published_messages(spark, topic).select(
        "poll_id", "timestamp", "quote_count", "value"
    )


def replay_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the source messages from bronze, then republish and return them."""
    topic = FileTopic(create_scratch_folder(spark))
    republish_bronze(Archive(spark, data_dir).bronze(), topic)
    return _read_published_messages(spark, topic).drop("timestamp")


def decode_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all retained messages into one row per tick, with its position in the message."""
    return decode_messages(Archive(spark, data_dir).messages())


DECODE_SNAPSHOTS_SQL = f"SELECT * FROM {sql.DECODED_TICKS}"


def recent_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live monitor's input: the last 1,000 ticks to arrive, before cleaning or watch list filtering."""
    return decode_latest_ticks(Archive(spark, data_dir).messages())


RECENT_TICKS_SQL = (
    f"{DECODE_SNAPSHOTS_SQL} ORDER BY {sql.ARRIVAL_ORDER_DESC} LIMIT 1000"
)


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages with their raw payloads and return the reason for each."""
    table = Lake.scratch(spark).quarantine
    quarantine(Archive(spark, data_dir).messages(), table)
    return table.read().drop("value")


MESSAGE_QUARANTINE_SQL = f"""
    SELECT topic, "partition", "offset", kafka_timestamp,
           CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'no_value'
                WHEN document IS NULL THEN 'malformed'
                WHEN elements IS NULL THEN 'wrong_shape'
                WHEN len(elements) = 0 THEN 'empty'
                WHEN list_count([element ->> 'id' FOR element IN elements]) < len(elements) THEN 'missing_id'
           END AS reason,
           coalesce(octet_length(value), 0) AS value_bytes
    FROM {sql.MESSAGES} WHERE reason IS NOT NULL
"""


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in message payloads against the declared schema."""
    return profile_payload_fields(Archive(spark, data_dir).messages())


PAYLOAD_FIELD_CENSUS_SQL = f"""
    WITH objects AS (SELECT kafka_timestamp, unnest(elements) AS element FROM {sql.MESSAGES}),
    fields AS (SELECT *, unnest(json_keys(element)) AS field_name FROM objects),
    kinds AS (SELECT *, lower(json_type(element, '/' || field_name)) AS kind FROM fields)
    SELECT field_name,
           CASE WHEN kind = 'varchar' THEN 'string' WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number'
                ELSE kind END AS json_type,
           count(*) AS occurrences, min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen,
           field_name IN ('id', 'symbol', 'name', 'current_price', 'last_updated') AS declared
    FROM kinds GROUP BY ALL
"""


def _read_published_messages(spark: SparkSession, topic: FileTopic) -> DataFrame:
    return spark.read.load(topic.path, topic.format).withColumn(
        "value", col("value").cast("string")
    )
