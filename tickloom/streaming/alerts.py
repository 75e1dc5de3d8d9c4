"""Streaming alerts for prices that have moved by a threshold percentage since the asset's last alert."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tickloom.functions.prices import percent_change
from tickloom.operators.selection import filter_positive_prices
from tickloom.operators.snapshots import decode_valid_ticks
from tickloom.schemas import (
    ARRIVAL_ORDER,
    DOUBLE,
    TIMESTAMP,
    LONG,
    STRING,
    build_schema,
)
from tickloom.sources.scratch import materialized
from tickloom.sources.tables import Table
from tickloom.streaming.running import StatefulJob

_ALERT_SCHEMA = build_schema(
    id=STRING,
    last_updated=TIMESTAMP,
    current_price=DOUBLE,
    base_price=DOUBLE,
    delta_pct=DOUBLE,
    direction=STRING,
)
_TICK_SCHEMA = build_schema(id=STRING, time=LONG, current_price=DOUBLE)


@dataclass(frozen=True)
class PriceAlerts(StatefulJob):
    """Append an alert and reset the asset's base price whenever the relative change from it reaches ``threshold``.

    An asset's first positive price is its initial base price. Ticks are processed in arrival order, and only if their
    event time is later than all previous ones, so late and duplicate ticks never trigger alerts. The state holds each
    asset's latest event time and base price.
    """

    name = "price_alerts"

    threshold: float = 0.02

    @property
    def alerts(self) -> Table:
        return self.results(self.name, _ALERT_SCHEMA)

    @property
    def state(self) -> Table:
        return self.lake.table(
            "price_alert_bases", build_schema(_TICK_SCHEMA, batch_id=LONG)
        )

    def advance(
        self,
        batch_df: DataFrame,
        state_df: DataFrame,
        write: Callable[[Table, DataFrame], None],
    ) -> None:
        """Write the alerts and updated state for a micro-batch, treating each asset's prior state as its first tick."""
        grouped_ticks = filter_positive_prices(decode_valid_ticks(batch_df)).groupBy(
            "id", unix_micros("last_updated").alias("time")
        )
        deduplicated_df = grouped_ticks.agg(
            F.min(struct(*ARRIVAL_ORDER, "current_price")).alias("arrival")
        )
        ticks = deduplicated_df.select("*", "arrival.current_price").unionByName(
            state_df, allowMissingColumns=True
        )
        preceding_window = (
            Window.partitionBy("id")
            .orderBy("arrival")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = ticks.withColumn(
            "is_late", F.max("time").over(preceding_window) >= col("time")
        )
        on_time_df = (
            flagged_df.where("is_late IS NOT TRUE")
            .sortWithinPartitions("id", "arrival")
            .select(_TICK_SCHEMA.names)
        )

        with materialized(
            _compute_alerts_and_states(on_time_df, self.threshold)
        ) as alerts_and_states:
            direction = when(col("current_price") > col("base_price"), "up").otherwise(
                "down"
            )
            change_cols = {
                "delta_pct": percent_change("base_price", "current_price"),
                "direction": direction,
            }
            alerts = alerts_and_states.where(col("base_price").isNotNull()).withColumns(
                change_cols
            )
            write(
                self.alerts, alerts.withColumn("last_updated", timestamp_micros("time"))
            )
            latest_state_aggs = F.max("time").alias("time"), max_by(
                "current_price", "time"
            ).alias("current_price")
            write(self.state, alerts_and_states.groupBy("id").agg(*latest_state_aggs))


def _compute_alerts_and_states(ticks: DataFrame, threshold: float) -> DataFrame:
    """Compute alerts and intermediate states (rows with null ``base_price``) from ticks sorted by asset and arrival.

    Each base price depends on the previous one, so one task processes an asset's deduplicated ticks per micro-batch.
    """
    output_schema = build_schema(_TICK_SCHEMA, base_price=DOUBLE)
    arrow_schema = to_arrow_schema(output_schema)

    def detect_alerts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_asset_id = base_price = None
        for batch in batches:
            alerts, state_by_asset = [], {}
            for asset_id, event_time, price in zip(*batch.to_pydict().values()):
                if asset_id != current_asset_id:
                    current_asset_id, base_price = asset_id, price
                elif price >= base_price * (1 + threshold) or price <= base_price * (
                    1 - threshold
                ):
                    alerts.append((current_asset_id, event_time, price, base_price))
                    base_price = price
                state_by_asset[current_asset_id] = (
                    current_asset_id,
                    event_time,
                    base_price,
                    None,
                )
            yield pa.record_batch(
                list(zip(*alerts, *state_by_asset.values())), schema=arrow_schema
            )

    return ticks.mapInArrow(detect_alerts, output_schema)
