"""Hourly market-cap-weighted index, computed from messages because market caps are dropped during landing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lit,
    product,
    struct,
    unix_micros,
    when,
)

from tickloom.functions.times import epoch_hour, hour_label
from tickloom.operators.selection import filter_positive_prices
from tickloom.operators.snapshots import min_by_order_and_arrival, decode_valid_ticks
from tickloom.schemas import DOUBLE, STRING, build_schema

_MARKET_CAP_TICK_SCHEMA = build_schema(
    id=STRING, current_price=DOUBLE, market_cap=DOUBLE, last_updated=STRING
)


def compute_chained_index(messages: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Compute a chain-linked index from hourly closes (each asset's last tick with a positive price and market cap).

    Between successive hours with closes, the level is multiplied by the mean price ratio of the assets present in
    both, weighted by their previous market cap, so assets entering or leaving cause no jumps. Ticks are aggregated to
    closes before any window is applied, and chaining runs on only one row per hour.
    """
    ticks = filter_positive_prices(
        decode_valid_ticks(messages, _MARKET_CAP_TICK_SCHEMA)
    ).filter(col("market_cap") > 0)
    close = min_by_order_and_arrival(
        [-unix_micros("last_updated")], ["current_price", "market_cap"]
    )
    closes = ticks.groupBy("id", epoch_hour("last_updated").alias("hour")).agg(
        close.alias("close")
    )
    previous_close = lag(struct("hour", "close.*")).over(
        Window.partitionBy("id").orderBy("hour")
    )
    ratio = col("close.current_price") / col("before.current_price")
    weight = col("before.market_cap")

    by_hour_pair = closes.withColumn("before", previous_close).groupBy(
        "hour", col("before.hour").alias("since")
    )
    cohorts = by_hour_pair.agg(
        count("*").alias("assets"),
        F.sum("close.market_cap").alias("market_cap"),
        (F.sum(ratio * weight) / F.sum(weight)).alias("ratio"),
    )
    # Within an hour, only the cohort with the latest previous close can match the preceding row's hour.
    hourly_stats = cohorts.groupBy("hour").agg(
        F.sum("assets").alias("assets"),
        F.sum("market_cap").alias("total_market_cap"),
        F.max(struct("since", "assets", "ratio")).alias("latest"),
    )
    hour_window = Window.orderBy("hour")
    matched_cohort = when(
        col("latest.since") == lag("hour").over(hour_window), col("latest")
    )
    return hourly_stats.withColumn("matched", matched_cohort).select(
        hour_label("hour").alias("date_hour_ref"),
        "assets",
        coalesce("matched.assets", lit(0)).alias("matched_assets"),
        "total_market_cap",
        (
            base_level * product(coalesce("matched.ratio", lit(1.0))).over(hour_window)
        ).alias("index_level"),
    )
