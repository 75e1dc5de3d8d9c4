"""Market indicators that compare a tick with earlier ticks of the same asset or another asset."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    lag,
    last,
    lead,
    lit,
    ln,
    max_by,
    pmod,
    sequence,
    sqrt,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    var_pop,
    when,
)

from tickloom.functions.prices import percent_change
from tickloom.functions.times import DAY, HOUR, epoch_hour, utc_date
from tickloom.operators.selection import (
    filter_positive_prices,
    filter_priced,
    join_watch_list_with_pushdown,
)
from tickloom.operators.series import SEGMENT_COLUMN, SegmentedSeries

_TICK_COLUMNS = ("id", "last_updated", "current_price")

# Each hour has a return for every asset, so joins on the hour are salted across this many buckets.
_HOUR_SALT_BUCKETS = 16


def rolling_change(silver: DataFrame, look_back: int = DAY) -> DataFrame:
    """Compute each tick's change from its asset's latest price at least ``look_back`` microseconds earlier.

    The as-of join uses a union instead of a range join. Each tick appears twice: as a price row at its own timestamp
    and as a lookup row at the earlier timestamp. Prices are then forward-filled into the lookup rows.
    """
    ticks = filter_priced(silver)
    event_micros = unix_micros("last_updated")
    price = col("current_price")
    prices = ticks.select(
        "id",
        event_micros.alias("at"),
        col("last_updated").alias("base_time"),
        price.alias("base_price"),
    )
    lookups = ticks.select(
        "id", (event_micros - look_back).alias("at"), "current_price"
    )
    timeline = prices.unionByName(lookups, allowMissingColumns=True)
    filled = SegmentedSeries(timeline, position="at").fill_forward(
        ["base_time", "base_price"]
    )
    return filled.filter(price.isNotNull()).select(
        "id",
        timestamp_micros(col("at") + look_back).alias("last_updated"),
        "current_price",
        "base_time",
        "base_price",
        percent_change("base_price", price).alias("delta_pct"),
    )


def compute_relative_prices(
    silver: DataFrame, benchmark_id: str, max_age: int = HOUR
) -> DataFrame:
    """Divide every other asset's prices by the benchmark asset's latest price, if it is at most ``max_age`` old.

    All ticks form a single series in which benchmark prices are forward-filled. Each segment's last benchmark tick is
    replicated into the following segments, up to and including the next one that has a benchmark tick.
    """
    series = SegmentedSeries(filter_priced(silver).select(*_TICK_COLUMNS), keys=[])
    segment = col(SEGMENT_COLUMN)
    event_time = col("last_updated")
    price = col("current_price")
    is_benchmark_price = (col("id") == benchmark_id) & (price > 0)

    next_benchmark_segment = lead(segment).over(
        Window.partitionBy("id").orderBy(segment)
    )
    replicated_ticks = (
        series.rows.filter(is_benchmark_price)
        .groupBy("id", SEGMENT_COLUMN)
        .agg(
            F.max(event_time).alias("last_updated"),
            max_by(price, event_time).alias("current_price"),
        )
        .withColumn(
            "needed_until", coalesce(next_benchmark_segment, segment + len(series.cuts))
        )
        .select(
            *_TICK_COLUMNS,
            explode(sequence(segment + 1, "needed_until")).alias(SEGMENT_COLUMN)
        )
    )

    benchmark_cols = {
        "lead_time": when(is_benchmark_price, event_time),
        "lead_price": when(is_benchmark_price, price),
    }
    filled_cols = {
        name: last(value, ignorenulls=True).over(series.within)
        for name, value in benchmark_cols.items()
    }
    is_fresh = unix_micros(event_time) - unix_micros("lead_time") <= max_age
    return (
        series.rows.unionByName(replicated_ticks)
        .withColumns(filled_cols)
        .filter(col("id") != benchmark_id)
        .select(
            *_TICK_COLUMNS,
            *[when(is_fresh, col(name)).alias(name) for name in benchmark_cols]
        )
        .withColumn("relative_price", price / col("lead_price"))
    )


def compute_max_drawdowns(silver: DataFrame) -> DataFrame:
    """Compute each asset's maximum drawdown. Ties resolve to the earliest trough and the earliest peak."""
    price = col("current_price")
    peak_candidate = struct(
        price.alias("price"), (-unix_micros("last_updated")).alias("earliness")
    )
    ticks = SegmentedSeries(
        filter_positive_prices(silver).select(*_TICK_COLUMNS)
    ).with_running_max(peak_candidate, "peak")
    drawdown_candidate = struct(
        (price / col("peak.price")).alias("ratio"),
        col("last_updated").alias("trough_time"),
        price.alias("trough_price"),
        timestamp_micros(-col("peak.earliness")).alias("peak_time"),
        col("peak.price").alias("peak_price"),
    )
    drawdown_pct = (col("peak_price") - col("trough_price")) / col("peak_price") * 100
    return (
        ticks.groupBy("id")
        .agg(F.min(drawdown_candidate).alias("fall"))
        .select(
            "id",
            "fall.peak_time",
            "fall.peak_price",
            "fall.trough_time",
            "fall.trough_price",
        )
        .withColumn("drawdown_pct", drawdown_pct)
    )


def compute_realised_volatility(silver: DataFrame) -> DataFrame:
    """Compute daily realised volatility (root sum of squared log returns) and price range per asset, in percent."""
    price = col("current_price")
    ticks = filter_positive_prices(silver).select(
        *_TICK_COLUMNS, utc_date("last_updated").alias("day")
    )
    log_return = ln(price / col("previous_price"))
    return (
        SegmentedSeries(ticks, keys=["id", "day"])
        .with_neighbours(price, "previous_price")
        .groupBy("id", "day")
        .agg(
            count("previous_price").alias("return_count"),
            (sqrt(F.sum(log_return * log_return)) * 100).alias("volatility_pct"),
            percent_change(F.min(price), F.max(price)).alias("range_pct"),
        )
    )


def compute_hourly_returns(silver: DataFrame) -> DataFrame:
    """Compute each asset's close-to-close log returns between consecutive clock hours."""
    asset_window = Window.partitionBy("id").orderBy("hour")
    is_consecutive = lag("hour").over(asset_window) == col("hour") - 1
    return (
        filter_positive_prices(silver)
        .groupBy("id", epoch_hour("last_updated").alias("hour"))
        .agg(max_by("current_price", "last_updated").alias("close"))
        .select(
            "id",
            "hour",
            when(
                is_consecutive, ln(col("close") / lag("close").over(asset_window))
            ).alias("gain"),
        )
        .filter(col("gain").isNotNull())
    )


def compute_watch_list_correlations(
    silver: DataFrame, watch_list: DataFrame, min_hours: int = 24
) -> DataFrame:
    """Compute the correlation and beta of each asset's hourly returns against each watched asset over shared hours."""
    # The join fans out each return once per watched asset, so the watch list is assumed to be small.
    watched_returns = compute_hourly_returns(
        join_watch_list_with_pushdown(silver, watch_list)
    ).toDF("watched_id", "hour", "watched_gain")
    salted_watched_returns = watched_returns.withColumn(
        "lane", explode(sequence(lit(0), lit(_HOUR_SALT_BUCKETS - 1)))
    )
    asset_return = col("gain")
    watched_return = col("watched_gain")

    def variance_or_null(values: Column) -> Column:
        return when(F.min(values) < F.max(values), var_pop(values))

    covariance = covar_pop(asset_return, watched_return)
    return (
        compute_hourly_returns(silver)
        .withColumn("lane", pmod(F.hash("id"), lit(_HOUR_SALT_BUCKETS)))
        .join(salted_watched_returns, ["hour", "lane"])
        .filter(col("id") != col("watched_id"))
        .groupBy("id", "watched_id")
        .agg(
            count("*").alias("shared_hours"),
            try_divide(
                covariance,
                sqrt(variance_or_null(asset_return) * variance_or_null(watched_return)),
            ).alias("correlation"),
            try_divide(covariance, variance_or_null(watched_return)).alias("beta"),
        )
        .filter(col("shared_hours") >= min_hours)
    )
