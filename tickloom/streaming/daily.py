"""Streaming daily aggregates by event time: running metrics for the latest day and final metrics for closed days."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, unix_date, unix_micros

from tickloom.functions.times import DAY, HOUR, after_midnight, utc_date
from tickloom.operators.daily import with_price_change
from tickloom.operators.snapshots import min_by_order_and_arrival, decode_valid_ticks
from tickloom.schemas import (
    ARRIVAL_ORDER,
    DAILY_CHANGE_SCHEMA,
    DATE,
    DOUBLE,
    ENVELOPE_SCHEMA,
    TIMESTAMP,
    INT,
    LONG,
    STRING,
    build_schema,
)
from tickloom.sources.scratch import cached
from tickloom.sources.tables import Table, create_local_dataframe
from tickloom.streaming.running import StatefulJob, TableJob

_CLOSED_DAY_SCHEMA = build_schema(
    id=STRING,
    day=DATE,
    open_price=DOUBLE,
    last_price=DOUBLE,
    delta_pct=DOUBLE,
    ticks=LONG,
)
_LATE_TICK_SCHEMA = build_schema(
    ENVELOPE_SCHEMA,
    position=INT,
    id=STRING,
    symbol=STRING,
    name=STRING,
    current_price=DOUBLE,
    last_updated=TIMESTAMP,
)

# Each open day stores its earliest and latest ticks as structs with the sort keys first.
# One extra state row stores the maximum message timestamp in the clock column.
_CANDIDATE_SCHEMA = build_schema(
    time=LONG,
    kafka_timestamp=TIMESTAMP,
    topic=STRING,
    partition=INT,
    offset=LONG,
    position=INT,
    current_price=DOUBLE,
)
_OPEN_DAY_SCHEMA = build_schema(
    id=STRING,
    day=DATE,
    earliest=_CANDIDATE_SCHEMA,
    latest=_CANDIDATE_SCHEMA,
    ticks=LONG,
    clock=LONG,
    batch_id=LONG,
)


class DailyChange(TableJob):
    """Maintain each asset's open price, last price and price change for its latest day.

    State is bounded to one row per asset regardless of the number of days, so no watermark is needed and late ticks
    are never dropped.
    """

    name = "daily_change"

    @property
    def table(self) -> Table:
        return self.lake.table(self.name, DAILY_CHANGE_SCHEMA)

    def prepare(self, messages: DataFrame) -> DataFrame:
        event_time = unix_micros("last_updated")
        day = utc_date("last_updated")
        daily_prices = (
            decode_valid_ticks(messages)
            .groupBy("id")
            .agg(
                F.max(day).alias("day"),
                _first_price_by(-unix_date(day), event_time).alias("open_price"),
                _first_price_by(-event_time).alias("last_price"),
            )
        )
        return with_price_change(daily_prices)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, ["id"])


@dataclass(frozen=True)
class DailyClose(StatefulJob):
    """Append each asset's daily aggregate once the day closes, ``grace`` microseconds after it ends, and evict it.

    Stream time (``clock``) is the maximum message timestamp seen so far. A day is finalized when stream time is more
    than ``disorder`` microseconds past its close. Ticks sent after their day's close, or delivered after it was
    finalized, go to ``late_ticks``. Every tick is therefore counted in a closed or open day, or recorded as late.
    """

    name = "daily_close"

    grace: int = 2 * HOUR
    disorder: int = 0

    @property
    def closed_days(self) -> Table:
        return self.results("closed_days", _CLOSED_DAY_SCHEMA)

    @property
    def late_ticks(self) -> Table:
        return self.results("late_ticks", _LATE_TICK_SCHEMA)

    @property
    def state(self) -> Table:
        return self.lake.table("open_days", _OPEN_DAY_SCHEMA)

    def advance(
        self,
        batch_df: DataFrame,
        state_df: DataFrame,
        write: Callable[[Table, DataFrame], None],
    ) -> None:
        (prev_stream_time,) = state_df.agg(F.max("clock")).first()
        (stream_time,) = batch_df.agg(
            greatest(unix_micros(F.max("timestamp")), lit(prev_stream_time))
        ).first()
        closes_at = after_midnight("day", DAY + self.grace)

        def is_finalized(as_of: int | None) -> Column:
            return (
                lit(False)
                if as_of is None
                else unix_micros(closes_at) + self.disorder < as_of
            )

        is_late = (col("kafka_timestamp") >= closes_at) | is_finalized(prev_stream_time)
        with cached(
            decode_valid_ticks(batch_df).withColumn("day", utc_date("last_updated"))
        ) as ticks:
            write(self.late_ticks, ticks.filter(is_late))
            daily_df = _merge_daily_state(
                ticks.filter(~is_late), state_df.filter(col("id").isNotNull())
            )
            price_cols = {
                "open_price": col("earliest.current_price"),
                "last_price": col("latest.current_price"),
            }
            write(
                self.closed_days,
                with_price_change(
                    daily_df.filter(is_finalized(stream_time)).withColumns(price_cols)
                ),
            )
            stream_time_df = create_local_dataframe(
                batch_df.sparkSession, [[stream_time]], "clock long"
            )
            write(
                self.state,
                daily_df.filter(~is_finalized(stream_time)).unionByName(
                    stream_time_df, allowMissingColumns=True
                ),
            )


def _merge_daily_state(ticks: DataFrame, open_days: DataFrame) -> DataFrame:
    event_time = unix_micros("last_updated")
    earliest, latest = (
        struct(sort_key.alias("time"), *ARRIVAL_ORDER, "current_price")
        for sort_key in (event_time, -event_time)
    )
    updates_df = ticks.select(
        "id",
        "day",
        earliest.alias("earliest"),
        latest.alias("latest"),
        lit(1).alias("ticks"),
    )
    grouped = updates_df.unionByName(open_days.select(updates_df.columns)).groupBy(
        "id", "day"
    )
    return grouped.agg(
        F.min("earliest").alias("earliest"),
        F.min("latest").alias("latest"),
        F.sum("ticks").alias("ticks"),
    )


def _first_price_by(*sort_keys: Column) -> Column:
    return min_by_order_and_arrival(sort_keys, ["current_price"])["current_price"]
