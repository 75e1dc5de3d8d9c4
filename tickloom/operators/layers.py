"""Transformations from raw rows to the bronze, silver and gold layers."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    current_timestamp,
    desc_nulls_last,
    lit,
    struct,
    unix_micros,
    when,
)

from tickloom.functions.expressions import evaluate_once
from tickloom.functions.times import (
    calendar_columns,
    epoch_hour,
    hour_label,
    parse_iso_timestamp,
)
from tickloom.operators.selection import get_first_per_key, get_top_n_ranked
from tickloom.schemas import BRONZE_SCHEMA, DEDUP_ORDER, SILVER_SCHEMA, TICK_KEY

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"

# Null-safe form of the tick key. The timestamp comes first because Spark sorts fastest on a leading
# high-cardinality numeric column.
_DEDUP_KEYS = ["time_key", "id"]
_NULL_TIME_SENTINEL = -(2**63)


def with_load_timestamp(
    df: DataFrame, column: str, load_time: datetime | None = None
) -> DataFrame:
    """Add a load timestamp column: ``load_time`` if given, otherwise the query or micro-batch start time."""
    return df.withColumn(column, lit(load_time) if load_time else current_timestamp())


def drop_null_keys(df: DataFrame, key: str = "id") -> DataFrame:
    """Drop rows with a null key. Empty strings are valid keys."""
    return df.filter(col(key).isNotNull())


def to_bronze(raw: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """Return raw rows with a non-null id, including their source file and load timestamp. Duplicates are kept."""
    return with_load_timestamp(
        drop_null_keys(raw), "processed_to_bronze", load_time
    ).select(BRONZE_SCHEMA.names)


def with_parsed_timestamp(df: DataFrame, column: str = "last_updated") -> DataFrame:
    """Parse a string column as a timestamp. Unparseable values become null."""
    return df.withColumn(column, evaluate_once(parse_iso_timestamp(column)))


def distinct_ticks(df: DataFrame) -> DataFrame:
    """Deduplicate bronze rows or decoded messages to one typed tick per id and timestamp.

    Different representations of the same timestamp are duplicates, as are all of an id's unparseable timestamps. The
    earliest-sent record is kept, with ties broken by value so that the result does not depend on row order.
    It retains all its columns and gains ``time_key`` for :func:`join_on_tick_key`.
    """
    typed = with_parsed_timestamp(df).withColumn(
        "current_price", col("current_price").try_cast("double")
    )
    return get_first_per_key(
        _with_time_key(typed),
        _DEDUP_KEYS,
        [asc_nulls_last(name) for name in DEDUP_ORDER],
    )


def to_silver(bronze: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """Deduplicate ticks and add their date, time and load timestamp. Values are not cleaned."""
    return with_silver_columns(distinct_ticks(bronze), load_time).select(
        SILVER_SCHEMA.names
    )


def with_silver_columns(
    ticks: DataFrame, load_time: datetime | None = None
) -> DataFrame:
    """Add the derived silver columns: UTC date, UTC time of day and load timestamp."""
    return with_load_timestamp(
        ticks.withColumns(calendar_columns("last_updated")),
        "processed_to_silver",
        load_time,
    )


def join_on_tick_key(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on id and timestamp, treating null timestamps as equal.

    The join keys match those of :func:`distinct_ticks`, so its output needs no additional shuffle or sort.
    """
    return (
        _with_time_key(left)
        .join(_with_time_key(right).drop("last_updated"), _DEDUP_KEYS, how)
        .drop("time_key")
    )


def find_new_ticks(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the deduplicated bronze ticks that are not in silver.

    A sort-merge join is hinted because silver's keys compress so well that Spark would broadcast millions of them.
    """
    return join_on_tick_key(distinct_ticks(bronze), silver.hint("merge"), "left_anti")


def compute_silver_changes(
    bronze: DataFrame, silver: DataFrame, load_time: datetime | None = None
) -> DataFrame:
    """Return the rows to upsert from bronze into silver, each labelled with its ``action``.

    Existing ticks take precedence, except that a null price is filled with the incoming price.
    """
    existing = silver.select(
        *TICK_KEY, struct("name", "symbol", "current_price").alias("stored")
    )
    is_new = col("stored").isNull()
    fills_null_price = (
        col("stored.current_price").isNull() & col("current_price").isNotNull()
    )
    preserved_cols = {
        name: when(is_new, col(name)).otherwise(col(f"stored.{name}"))
        for name in ("name", "symbol")
    }
    joined = join_on_tick_key(distinct_ticks(bronze), existing.hint("merge"), "left")
    changes = joined.filter(is_new | fills_null_price).withColumns(preserved_cols)
    action = when(is_new, INSERTED).otherwise(UPDATED)
    return with_silver_columns(changes, load_time).select(
        *SILVER_SCHEMA.names, action.alias("action")
    )


def to_gold(silver: DataFrame) -> DataFrame:
    """Select each tick's name, price and hour. Gold has no id, so assets that share a name are indistinguishable."""
    return silver.select(
        "name",
        "current_price",
        hour_label(epoch_hour("last_updated")).alias("date_hour_ref"),
    )


def preview_gold(gold: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` gold rows, ranked by hour descending, then by name and price."""
    order_by = [
        desc_nulls_last("date_hour_ref"),
        asc_nulls_last("name"),
        asc_nulls_last("current_price"),
    ]
    return get_top_n_ranked(gold, order_by, limit)


def _with_time_key(ticks: DataFrame) -> DataFrame:
    if "time_key" in ticks.columns:
        return ticks
    return ticks.withColumn(
        "time_key", coalesce(unix_micros("last_updated"), lit(_NULL_TIME_SENTINEL))
    )
