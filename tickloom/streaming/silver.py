"""Streaming jobs that update the silver table, hourly means and forecasts directly from the topic.

These jobs accept arbitrarily late data, so they must retain every tick. To avoid an unbounded state store, ticks are
kept in a table partitioned by hour, and each batch reads only the partitions it affects.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from tickloom.forecast.features import with_lags
from tickloom.forecast.forest import predict
from tickloom.functions.expressions import nulls_last
from tickloom.functions.times import epoch_hour, label_to_epoch_hour
from tickloom.operators.hourly import compute_hourly_means_from_silver
from tickloom.operators.layers import (
    INSERTED,
    UPDATED,
    distinct_ticks,
    join_on_tick_key,
    drop_null_keys,
    with_silver_columns,
)
from tickloom.operators.selection import (
    build_time_pruning_filter,
    filter_assets,
    filter_timestamped,
)
from tickloom.operators.snapshots import decode_messages
from tickloom.plans.incremental import apply_changes
from tickloom.plans.lake import partition_by_hour
from tickloom.schemas import (
    DOUBLE,
    HOURLY_MEAN_SCHEMA,
    TIMESTAMP,
    INT,
    LONG,
    DEDUP_ORDER,
    SILVER_SCHEMA,
    STRING,
    TICK_KEY,
    build_schema,
)
from tickloom.sources.scratch import cached, materialized
from tickloom.sources.tables import DerivedPartitionColumn, Table, occurs_in
from tickloom.streaming.running import TableJob

_SILVER_WITH_ENVELOPE_SCHEMA = build_schema(
    SILVER_SCHEMA, kafka_timestamp=TIMESTAMP, partition=INT, offset=LONG
)
_FORECAST_INPUT_SCHEMA = build_schema(
    date_hour_ref=STRING, avg_price=DOUBLE, previous_price=DOUBLE
)


@dataclass(frozen=True)
class LiveSilver(TableJob):
    """Incrementally maintains a silver table that always matches a full rebuild from all messages so far.

    Each row also stores its Kafka metadata, because a later batch may contain a duplicate that was sent earlier.
    """

    name: str = "live_silver"

    @property
    def table(self) -> Table:
        return self.lake.table(
            self.name, _SILVER_WITH_ENVELOPE_SCHEMA, partition_by_hour("last_updated")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_to_silver(batch_df)) as ticks:
            self.merge(ticks)

    def merge(self, ticks: DataFrame) -> None:
        """Idempotently upsert the ticks that are new or take precedence over the stored rows."""
        self.table.recover()
        if not self.table.exists():
            self.table.append(ticks)
            return
        precedence = nulls_last(DEDUP_ORDER)
        stored_precedence = col("stored_precedence")
        candidate_ticks = self.table.read_for_update(like=ticks).filter(
            build_time_pruning_filter(ticks)
        )
        stored_ticks = candidate_ticks.select(
            *TICK_KEY, precedence.alias("stored_precedence")
        )
        action = when(stored_precedence.isNull(), INSERTED).when(
            precedence < stored_precedence, UPDATED
        )
        ticks_with_action = join_on_tick_key(ticks, stored_ticks, "left").select(
            *ticks.columns, action.alias("action")
        )
        with materialized(
            ticks_with_action.filter(col("action").isNotNull())
        ) as changes:
            apply_changes(self.table, changes)


@dataclass(frozen=True)
class LiveHourlyMeans(TableJob):
    """Maintains hourly means per asset name over deduplicated ticks.

    Hourly partitions affected by a batch are recomputed from the stored ticks and overwritten in full. This makes
    replays idempotent and handles a tick being superseded by a duplicate with a different asset name.
    """

    name: str = "live_hourly_means"

    @property
    def ticks(self) -> LiveSilver:
        return LiveSilver(self.lake, f"{self.name}_ticks")

    @property
    def table(self) -> Table:
        return self.lake.table(
            self.name,
            HOURLY_MEAN_SCHEMA,
            DerivedPartitionColumn("hour", LONG, label_to_epoch_hour("date_hour_ref")),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(filter_timestamped(batch_to_silver(batch_df))) as ticks:
            self.ticks.merge(ticks)
            self.table.replace(
                compute_hourly_means_from_silver(
                    self.ticks.table.read_for_update(like=ticks)
                )
            )


@dataclass(frozen=True)
class LiveForecasts(TableJob):
    """Maintains a next-hour forecast for every streamed hour of one asset, using the model stored in the lake."""

    name = "live_forecasts"

    asset_name: str

    @cached_property
    def model(self) -> PipelineModel:
        return PipelineModel.load(self.lake.model_path)

    @property
    def ticks(self) -> LiveSilver:
        """The tick store. It covers all assets, since an earlier duplicate under another name can supersede a tick."""
        return LiveSilver(self.lake, "live_forecast_ticks")

    @property
    def means(self) -> Table:
        return self.lake.table("live_forecast_means", HOURLY_MEAN_SCHEMA)

    @property
    def table(self) -> Table:
        return self.lake.table(
            self.name, build_schema(_FORECAST_INPUT_SCHEMA, prediction=DOUBLE)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Score the hours with new or changed inputs, and reuse the stored forecasts whose inputs are unchanged."""
        self._refresh_means(batch_df)
        lagged_means = with_lags(self.means.read(), 1)
        inputs = lagged_means.select(
            "date_hour_ref", "avg_price", col("lag_1").alias("previous_price")
        ).dropna()
        joined_df = inputs.join(
            self.table.read_for_update(), _FORECAST_INPUT_SCHEMA.names, "left"
        )
        lag_columns = {
            "lag_1": col("avg_price"),
            "lag_2": col("previous_price"),
            "lag_3": col("previous_price"),
        }
        scored_df = predict(
            self.model,
            joined_df.filter(isnull("prediction"))
            .drop("prediction")
            .withColumns(lag_columns),
        )
        self.table.replace(
            joined_df.filter(isnotnull("prediction")).unionByName(
                scored_df.drop(*lag_columns)
            )
        )

    def _refresh_means(self, batch_df: DataFrame) -> None:
        with cached(filter_timestamped(batch_to_silver(batch_df))) as ticks:
            self.ticks.merge(ticks)
            asset_ticks = filter_assets(
                self.ticks.table.read_for_update(like=ticks), "name", [self.asset_name]
            )
            is_affected_hour = occurs_in(
                label_to_epoch_hour("date_hour_ref"), ticks, epoch_hour("last_updated")
            )
            self.means.replace(
                compute_hourly_means_from_silver(asset_ticks).unionByName(
                    self.means.read_for_update().filter(~is_affected_hour)
                )
            )


def batch_to_silver(messages: DataFrame) -> DataFrame:
    """Decode a batch of messages into deduplicated silver rows with their Kafka metadata."""
    ticks = distinct_ticks(drop_null_keys(decode_messages(messages)))
    return with_silver_columns(ticks).select(_SILVER_WITH_ENVELOPE_SCHEMA.names)
