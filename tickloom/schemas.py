"""Explicit schemas for all data the library reads and writes. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BINARY = BinaryType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``fields`` as nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# A single market API quote and the response to a single poll.
QUOTE_SCHEMA = build_schema(
    id=STRING,
    symbol=STRING,
    name=STRING,
    current_price=DOUBLE,
    market_cap=DOUBLE,
    total_volume=DOUBLE,
    last_updated=STRING,
)
RESPONSE_SCHEMA = build_schema(
    poll_id=LONG, polled_at=TIMESTAMP, status_code=INT, quotes=ArrayType(QUOTE_SCHEMA)
)

# A topic message, the metadata carried over to its ticks, and the fields parsed from each payload element.
MESSAGE_SCHEMA = build_schema(
    topic=STRING, partition=INT, offset=LONG, timestamp=TIMESTAMP, value=BINARY
)
ENVELOPE_SCHEMA = build_schema(
    topic=STRING, partition=INT, offset=LONG, kafka_timestamp=TIMESTAMP
)
TICK_SCHEMA = build_schema(
    id=STRING, symbol=STRING, name=STRING, current_price=DOUBLE, last_updated=STRING
)

# Medallion layers. Timestamps remain strings until silver so that a malformed value cannot drop a row.
RAW_SCHEMA = build_schema(
    build_schema(
        topic=STRING,
        partition=LONG,
        offset=LONG,
        kafka_timestamp=STRING,
        ingested_at=STRING,
    ),
    TICK_SCHEMA,
)
BRONZE_SCHEMA = build_schema(
    RAW_SCHEMA, origin_file=STRING, processed_to_bronze=TIMESTAMP
)
SILVER_SCHEMA = build_schema(
    id=STRING,
    name=STRING,
    symbol=STRING,
    current_price=DOUBLE,
    last_updated=TIMESTAMP,
    last_updated_date=DATE,
    last_updated_time=STRING,
    processed_to_silver=TIMESTAMP,
)
GOLD_SCHEMA = build_schema(name=STRING, current_price=DOUBLE, date_hour_ref=STRING)

# Tables derived from the layers and the topic.
HOURLY_MEAN_SCHEMA = build_schema(
    name=STRING, date_hour_ref=STRING, avg_price=DOUBLE, ticks=LONG, priced_ticks=LONG
)
HOURLY_MEANS_TABLE_SCHEMA = build_schema(HOURLY_MEAN_SCHEMA, day=DATE)
DAILY_CHANGE_SCHEMA = build_schema(
    id=STRING,
    day=DATE,
    open_price=DOUBLE,
    last_price=DOUBLE,
    delta_abs=DOUBLE,
    delta_pct=DOUBLE,
)
ASSET_PERIOD_SCHEMA = build_schema(
    id=STRING,
    version=LONG,
    name=STRING,
    symbol=STRING,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    ticks=LONG,
)
QUARANTINED_MESSAGE_SCHEMA = build_schema(
    ENVELOPE_SCHEMA, reason=STRING, value_bytes=LONG, value=BINARY
)

# An archived raw folder: its lines and the files committed by the landing job.
LANDED_LINE_SCHEMA = build_schema(file_name=STRING, line_no=LONG, line=STRING)
LANDING_COMMIT_SCHEMA = build_schema(
    file_name=STRING, topic=STRING, batch_id=LONG, committed_at=TIMESTAMP
)

WATCH_LIST_SCHEMA = build_schema(id=STRING, slot=INT, color=STRING)

MESSAGE_KEY = ("topic", "partition", "offset")
TICK_KEY = ("id", "last_updated")

# Topics have no ordering guarantee across partitions, so these columns impose a total order on decoded ticks.
ARRIVAL_ORDER = ("kafka_timestamp", "topic", "partition", "offset", "position")

# Silver deduplicates ticks by keeping the first row ordered by these columns (ascending, nulls last).
DEDUP_ORDER = (
    "kafka_timestamp",
    "partition",
    "offset",
    "current_price",
    "name",
    "symbol",
)
