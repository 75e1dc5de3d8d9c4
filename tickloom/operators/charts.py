"""Data preparation for price charts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    inline,
    lit,
    min_by,
    struct,
    try_multiply,
    unix_micros,
)

from tickloom.functions.prices import chart_title
from tickloom.functions.times import utc_date
from tickloom.operators.selection import filter_priced, filter_timestamped
from tickloom.operators.series import SegmentedSeries

_POINT_COLUMNS = ("id", "last_updated", "current_price")


def numbered_points(silver: DataFrame) -> DataFrame:
    """Return every timestamped tick as a chart point, numbered per asset in time order."""
    points = SegmentedSeries(
        filter_timestamped(silver).select(*_POINT_COLUMNS)
    ).with_number("point")
    return points.select(
        "id", "point", "last_updated", "current_price", chart_title("id").alias("title")
    )


def downsample(silver: DataFrame, buckets: int = 250) -> DataFrame:
    """Keep the first, last, lowest and highest tick in each of ``buckets`` equal-width time buckets per asset.

    On a chart ``buckets`` pixels wide, the downsampled line looks the same as the full series (Jugel et al.,
    "M4: A Visualization-Oriented Time Series Data Aggregation", 2014). Price ties are broken by earliest timestamp.
    """
    event_time = unix_micros("last_updated")
    price = col("current_price")
    asset_window = Window.partitionBy("id")
    ticks = filter_priced(silver).select(
        *_POINT_COLUMNS, utc_date("last_updated").alias("day")
    )

    # Replicate each asset's time range per day. With id as the only join key, all its ticks would go to one task.
    daily_ranges = ticks.groupBy("id", "day").agg(
        F.min(event_time).alias("first"), F.max(event_time).alias("last")
    )
    asset_ranges = daily_ranges.withColumns(
        {
            "start": F.min("first").over(asset_window),
            "end": F.max("last").over(asset_window),
        }
    )

    elapsed = event_time - col("start")
    duration = col("end") - col("start") + 1
    bucket = coalesce(
        call_function("div", try_multiply(elapsed, lit(buckets)), duration),
        call_function("div", elapsed.cast("decimal(20,0)") * buckets, duration),
    )
    tick = struct("last_updated", "current_price")
    m4_points = array(
        F.min(tick),
        F.max(tick),
        min_by(tick, struct(price, "last_updated")),
        min_by(tick, struct(-price, "last_updated")),
    )
    return (
        ticks.join(asset_ranges, ["id", "day"])
        .groupBy("id", bucket.cast("int").alias("bucket"))
        .agg(array_distinct(m4_points).alias("kept"))
        .select("id", "bucket", inline("kept"))
        .select("id", "last_updated", "bucket", "current_price")
    )
