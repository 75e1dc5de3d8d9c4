"""Live volatility: price ranges over sliding windows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import window

from tickloom.functions.prices import percent_change
from tickloom.operators.selection import filter_positive_prices
from tickloom.operators.snapshots import decode_valid_ticks
from tickloom.plans.lake import partition_by_hour
from tickloom.schemas import DOUBLE, TIMESTAMP, STRING, build_schema
from tickloom.sources.scratch import cached
from tickloom.sources.tables import Table
from tickloom.streaming.running import TableJob

_RANGE_SCHEMA = build_schema(
    id=STRING,
    window_start=TIMESTAMP,
    low_price=DOUBLE,
    high_price=DOUBLE,
    range_pct=DOUBLE,
)


@dataclass(frozen=True)
class SlidingRanges(TableJob):
    """Maintains each asset's low and high over windows that slide by ``step_minutes`` and span ``steps`` steps.

    Merging a min or max is idempotent, so the table is the only state and arbitrarily late ticks are accepted.
    Each batch reads and rewrites only the hourly partitions in which its windows start.
    """

    name = "sliding_ranges"

    step_minutes: int = 15
    steps: int = 4

    @property
    def table(self) -> Table:
        return self.lake.table(
            self.name, _RANGE_SCHEMA, partition_by_hour("window_start")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            self._windows(filter_positive_prices(decode_valid_ticks(batch_df)))
        ) as new_ranges:
            combined_ranges = new_ranges.unionByName(
                self.table.read_for_update(like=new_ranges).drop("range_pct")
            )
            merged_ranges = combined_ranges.groupBy("id", "window_start").agg(
                F.min("low_price").alias("low_price"),
                F.max("high_price").alias("high_price"),
            )
            self.table.replace(
                merged_ranges.withColumn(
                    "range_pct", percent_change("low_price", "high_price")
                )
            )

    def _windows(self, ticks: DataFrame) -> DataFrame:
        """Return each step's low and high once per overlapping window, pre-aggregating to avoid replicating ticks."""
        slide_duration = f"{self.step_minutes} minutes"
        window_duration = f"{self.step_minutes * self.steps} minutes"
        step_ranges = ticks.groupBy(
            "id", window("last_updated", slide_duration)["start"].alias("step_start")
        ).agg(
            F.min("current_price").alias("low_price"),
            F.max("current_price").alias("high_price"),
        )
        return step_ranges.withColumn(
            "window_start",
            window("step_start", window_duration, slide_duration)["start"],
        ).drop("step_start")
