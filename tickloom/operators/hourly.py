"""Hourly price aggregations.

Ticks are aggregated by hour before any per-asset window is applied, so each window partition holds one row per hour
of history regardless of the asset's tick count.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from tickloom.functions.expressions import floor_div
from tickloom.functions.times import DAY, HOUR, SECOND, epoch_hour, hour_label
from tickloom.operators.selection import filter_priced
from tickloom.operators.series import SegmentedSeries


def compute_hourly_means_from_gold(gold: DataFrame) -> DataFrame:
    """Compute the unweighted mean of non-null prices per name and hour. Null names and hours form their own groups."""
    return _aggregate_means(gold.groupBy("name", "date_hour_ref"))


def compute_hourly_means_from_silver(silver: DataFrame) -> DataFrame:
    """Compute the same means as :func:`compute_hourly_means_from_gold`, formatting labels per hour instead of per tick."""
    return _compute_means_by_epoch_hour(silver).select(
        "name", _hour_label_column(), "avg_price", "ticks", "priced_ticks"
    )


def compute_hourly_mean_updates(silver: DataFrame, new_ticks: DataFrame) -> DataFrame:
    """Compute the old and updated means of the hours that receive a new tick with a name, timestamp and price."""
    price = col("current_price")

    def aggregate_totals(ticks: DataFrame, prefix: str) -> DataFrame:
        return ticks.groupBy("name", epoch_hour("last_updated").alias("hour")).agg(
            count("*").alias(f"{prefix}_rows"),
            count(price).alias(f"{prefix}_ticks"),
            F.sum(price).alias(f"{prefix}_sum"),
        )

    new_totals = aggregate_totals(_filter_named_and_priced(new_ticks), "new")
    joined = new_totals.join(
        aggregate_totals(silver, "old"), ["name", "hour"], "left"
    ).fillna(0, ["old_rows", "old_ticks", "old_sum"])
    priced_ticks = col("old_ticks") + col("new_ticks")
    return joined.select(
        "name",
        _hour_label_column(),
        "old_ticks",
        try_divide("old_sum", "old_ticks").alias("old_avg_price"),
        "new_ticks",
        ((col("old_sum") + col("new_sum")) / priced_ticks).alias("avg_price"),
        (col("old_rows") + col("new_rows")).alias("ticks"),
        priced_ticks.alias("priced_ticks"),
    )


def forward_fill_hourly_means(silver: DataFrame) -> DataFrame:
    """Return each name's hourly means from its first to its last hour, forward-filling hours without ticks."""
    observed_hour = col("observed_hour")
    next_observed_hour = lead(observed_hour).over(
        Window.partitionBy("name").orderBy(observed_hour)
    )
    hours_stale = col("hour") - observed_hour
    return (
        _compute_means_by_epoch_hour(_filter_named_and_priced(silver))
        .withColumnRenamed("hour", "observed_hour")
        .withColumn("stands_until", coalesce(next_observed_hour - 1, observed_hour))
        .withColumn("hour", explode(sequence(observed_hour, "stands_until")))
        .select(
            "name",
            _hour_label_column(),
            "avg_price",
            when(hours_stale == 0, col("ticks")).otherwise(0).alias("ticks"),
            hours_stale.alias("hours_stale"),
        )
    )


def compute_moving_average(silver: DataFrame, hours: int = 24) -> DataFrame:
    """Compute the moving average, low and high of each name's hourly means over the trailing ``hours`` clock hours."""
    trailing_window = (
        Window.partitionBy("name")
        .orderBy("hour")
        .rangeBetween(1 - hours, Window.currentRow)
    )
    return _compute_means_by_epoch_hour(_filter_named_and_priced(silver)).select(
        "name",
        _hour_label_column(),
        "avg_price",
        count("*").over(trailing_window).cast("int").alias("hours_used"),
        avg("avg_price").over(trailing_window).alias("moving_avg"),
        F.min("avg_price").over(trailing_window).alias("moving_low"),
        F.max("avg_price").over(trailing_window).alias("moving_high"),
    )


def compute_time_weighted_means(silver: DataFrame) -> DataFrame:
    """Compute the time-weighted average price (TWAP) per id and hour.

    Each hour opens at the previous tick's price, however old that tick is. An id's first hour starts at its first tick.
    """
    event_time = col("at")
    price = col("current_price")
    previous_tick = col("previous")
    ticks = filter_priced(silver).select(
        "id", unix_micros("last_updated").alias("at"), price
    )
    ticks = SegmentedSeries(ticks, position="at").with_neighbours(
        struct(event_time, price), "previous"
    )

    # Each tick covers the interval since the previous tick or the start of its hour, whichever is later.
    offset_in_hour = pmod(event_time, lit(HOUR))
    interval = when(
        previous_tick.isNotNull(),
        least(event_time - previous_tick["at"], offset_in_hour),
    )
    final_interval = HOUR - F.max(offset_in_hour)
    weighted_sum = (
        coalesce(F.sum(interval * previous_tick["current_price"]), lit(0))
        + max_by(price, event_time) * final_interval
    )
    covered_micros = coalesce(F.sum(interval), lit(0)) + final_interval
    return (
        ticks.groupBy("id", floor_div(event_time, HOUR).alias("hour"))
        .agg(
            (weighted_sum / covered_micros).alias("weighted_price"),
            (covered_micros / SECOND).alias("covered_seconds"),
        )
        .select("id", _hour_label_column(), "weighted_price", "covered_seconds")
    )


def build_candles(silver: DataFrame) -> DataFrame:
    """Build hourly and daily OHLC candles with the mean price per id. Daily candles are rolled up from hourly ones."""
    price = col("current_price")
    ticks = filter_priced(silver).select(
        "id",
        unix_micros("last_updated").alias("start"),
        *[
            price.alias(name)
            for name in (
                "open_price",
                "high_price",
                "low_price",
                "close_price",
                "total",
            )
        ],
        lit(1).alias("ticks"),
    )
    hourly_candles = _roll_up_candles(ticks, HOUR)
    daily_candles = _roll_up_candles(hourly_candles, DAY)
    return (
        hourly_candles.withColumn("grain", lit("hour"))
        .unionByName(daily_candles.withColumn("grain", lit("day")))
        .select(
            "id",
            "grain",
            timestamp_micros("start").alias("period_start"),
            "open_price",
            "high_price",
            "low_price",
            "close_price",
            (col("total") / col("ticks")).alias("avg_price"),
            "ticks",
        )
    )


def _roll_up_candles(candles: DataFrame, period: int) -> DataFrame:
    return (
        candles.groupBy("id", (floor_div("start", period) * period).alias("period"))
        .agg(
            min_by("open_price", "start").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", "start").alias("close_price"),
            F.sum("total").alias("total"),
            F.sum("ticks").alias("ticks"),
        )
        .withColumnRenamed("period", "start")
    )


def _filter_named_and_priced(silver: DataFrame) -> DataFrame:
    return filter_priced(silver).filter(col("name").isNotNull())


def _compute_means_by_epoch_hour(silver: DataFrame) -> DataFrame:
    return _aggregate_means(
        silver.groupBy("name", epoch_hour("last_updated").alias("hour"))
    )


def _aggregate_means(grouped: GroupedData) -> DataFrame:
    price = col("current_price")
    return grouped.agg(
        avg(price).alias("avg_price"),
        count("*").alias("ticks"),
        count(price).alias("priced_ticks"),
    )


def _hour_label_column() -> Column:
    return hour_label("hour").alias("date_hour_ref")
