"""Streaming job that maintains the latest price for each asset."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_micros

from tickloom.operators.selection import filter_priced
from tickloom.operators.snapshots import min_by_order_and_arrival, decode_valid_ticks
from tickloom.schemas import DOUBLE, TIMESTAMP, STRING, build_schema
from tickloom.sources.tables import Table
from tickloom.streaming.running import TableJob

_LATEST_QUOTE_SCHEMA = build_schema(
    name=STRING,
    symbol=STRING,
    current_price=DOUBLE,
    last_updated=TIMESTAMP,
    kafka_timestamp=TIMESTAMP,
)


class LatestPrices(TableJob):
    """Upserts each asset's latest priced tick by event time. Late or duplicate ticks never overwrite it."""

    name = "latest_prices"

    @property
    def table(self) -> Table:
        return self.lake.table(
            self.name, build_schema(build_schema(id=STRING), _LATEST_QUOTE_SCHEMA)
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        latest_tick = min_by_order_and_arrival(
            [-unix_micros("last_updated")], _LATEST_QUOTE_SCHEMA.names
        )
        return (
            filter_priced(decode_valid_ticks(messages))
            .groupBy("id")
            .agg(latest_tick.alias("tick"))
            .select("id", "tick.*")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, ["id"])
