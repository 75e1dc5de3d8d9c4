"""Batch jobs that write messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickloom.functions.times import parse_iso_timestamp
from tickloom.operators.audits import find_invalid_messages
from tickloom.operators.snapshots import encode_responses, reconstruct_snapshots
from tickloom.sources.tables import Table
from tickloom.sources.topics import Topic


def publish_responses(responses: DataFrame, topic: Topic) -> None:
    """Publishes one snapshot for each successful poll. Failed polls are skipped.

    Kafka assigns partitions and offsets itself. A folder-backed topic does not, so the poll id is used as the offset.
    """
    metadata_columns = {
        "topic": lit(topic.name),
        "partition": lit(0),
        "offset": col("poll_id"),
    }
    topic.publish(encode_responses(responses).withColumns(metadata_columns))


def republish_bronze(bronze: DataFrame, topic: Topic) -> None:
    """Publishes snapshots reconstructed from bronze, for consumers that need history beyond the topic's retention."""
    topic.publish(
        reconstruct_snapshots(bronze).withColumn(
            "timestamp", parse_iso_timestamp("kafka_timestamp")
        )
    )


def quarantine(messages: DataFrame, table: Table) -> None:
    """Overwrites ``table`` with the invalid messages, keeping their original bytes so they can be fixed and resent."""
    table.overwrite(find_invalid_messages(messages))
