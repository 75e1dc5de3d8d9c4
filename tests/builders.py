"""Helpers for building small test inputs."""

import json
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.operators.layers import with_silver_columns
from tickloom.sources.tables import create_local_dataframe

LOADED_AT = datetime(2024, 2, 1, tzinfo=UTC)


def at(text: str) -> datetime:
    """Parse ``[DD ]HH:MM[:SS]`` as a naive UTC datetime in January 2024. The day defaults to the 2nd."""
    return datetime.fromisoformat(
        f"2024-01-{text}" if " " in text else f"2024-01-02 {text}"
    )


def to_iso_string(timestamp: datetime | str) -> str:
    return (at(timestamp) if isinstance(timestamp, str) else timestamp).isoformat(
        timespec="milliseconds"
    ) + "Z"


def make_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    """Build a DataFrame from dicts keyed by field name. Missing fields are null."""
    return create_local_dataframe(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def make_tick(asset_id: str | None, time: str, price: float | None, **fields) -> dict:
    """Build a tick payload with its timestamp as an ISO 8601 string."""
    asset = {"id": asset_id, "symbol": asset_id, "name": asset_id and asset_id.upper()}
    return {
        **asset,
        "current_price": price,
        "last_updated": to_iso_string(time),
        **fields,
    }


def make_message(offset: int, sent_at: str, value, partition: int = 0) -> dict:
    """Build a Kafka message, serializing ``value`` as JSON unless it is bytes or None."""
    payload = (
        value
        if value is None or isinstance(value, bytes)
        else json.dumps(value).encode()
    )
    return {
        "topic": "quotes",
        "partition": partition,
        "offset": offset,
        "timestamp": at(sent_at),
        "value": payload,
    }


def messages(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.MESSAGE_SCHEMA, list(rows))


def bronze(spark: SparkSession, *ticks: dict) -> DataFrame:
    """Build a bronze DataFrame. Offsets and Kafka timestamps follow argument order unless a tick overrides them."""
    lineage = {
        "topic": "quotes",
        "partition": 0,
        "origin_file": "file:/raw/old.json",
        "processed_to_bronze": LOADED_AT,
    }
    envelopes = [
        {
            "offset": n,
            "kafka_timestamp": to_iso_string(at("23:00") + timedelta(seconds=n)),
        }
        for n in range(len(ticks))
    ]
    return make_df(
        spark,
        schemas.BRONZE_SCHEMA,
        [{**lineage, **envelope, **row} for envelope, row in zip(envelopes, ticks)],
    )


def silver(spark: SparkSession, *ticks: tuple) -> DataFrame:
    """Build a silver DataFrame from ``(id, time, price)`` or ``(id, time, price, name)`` tuples."""
    rows = [
        (
            asset_id,
            name[0] if name else asset_id.upper(),
            asset_id,
            price,
            at(time) if isinstance(time, str) else time,
        )
        for asset_id, time, price, *name in ticks
    ]
    return with_silver_columns(
        create_local_dataframe(spark, rows, schemas.SILVER_SCHEMA[:5]), LOADED_AT
    )


def hourly_series(asset_id: str, prices) -> list[tuple]:
    """Build one tick per hour as input for :func:`silver`."""
    return [
        (asset_id, at("00:30") + timedelta(hours=hour), float(price))
        for hour, price in enumerate(prices)
    ]
