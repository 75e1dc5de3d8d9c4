"""Daily open price, last price and price change per asset."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, row_number, struct, when

from tickloom.functions.prices import (
    card_label,
    format_change,
    percent_change,
    format_price,
)
from tickloom.functions.times import utc_date
from tickloom.operators.selection import filter_positive_prices, filter_timestamped

EVENT_ORDER = ("last_updated",)
CHANGE_COLUMNS = ("id", "day", "open_price", "last_price", "delta_abs", "delta_pct")


def with_price_change(daily_prices: DataFrame) -> DataFrame:
    """Add the unrounded absolute and percentage change from ``open_price`` to ``last_price``."""
    open_price = col("open_price")
    last_price = col("last_price")
    return daily_prices.withColumns(
        {
            "delta_abs": last_price - open_price,
            "delta_pct": percent_change(open_price, last_price),
        }
    )


def get_open_and_last_prices(
    ticks: DataFrame, order_by: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Return the first and last price by ``order_by``, and the change, per id and UTC day. Null prices are not skipped."""
    sort_key = _build_sort_key(order_by)
    daily_groups = filter_timestamped(ticks).groupBy(
        "id", utc_date("last_updated").alias("day")
    )
    return with_price_change(
        daily_groups.agg(
            min_by("current_price", sort_key).alias("open_price"),
            max_by("current_price", sort_key).alias("last_price"),
            F.max(sort_key).alias("last_place"),
            count("*").alias("ticks"),
        )
    )


def compute_daily_changes(ticks: DataFrame) -> DataFrame:
    """Compute each asset's daily price changes by event time, and flag its latest day."""
    is_latest = col("day") == F.max("day").over(Window.partitionBy("id"))
    return get_open_and_last_prices(ticks).select(
        *CHANGE_COLUMNS, "ticks", is_latest.alias("is_latest")
    )


def compute_latest_daily_change(
    ticks: DataFrame, order_by: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Compute each asset's price change on the day of its last tick by ``order_by``.

    In arrival order, a late-arriving tick can select a day earlier than the asset's latest. ``set_back`` flags this.
    """
    asset_window = Window.partitionBy("id")
    return (
        get_open_and_last_prices(ticks, order_by)
        .withColumns(
            {
                "newest_day": F.max("day").over(asset_window),
                "final_place": F.max("last_place").over(asset_window),
            }
        )
        .filter(col("last_place") == col("final_place"))
        .select(*CHANGE_COLUMNS, (col("newest_day") > col("day")).alias("set_back"))
    )


def filter_to_latest_day(
    ticks: DataFrame, order_by: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Keep each asset's ticks from the same ``day`` as its last tick by ``order_by``."""
    sort_key = _build_sort_key(order_by)
    dated_ticks = filter_timestamped(ticks).withColumn("day", utc_date("last_updated"))
    latest_days = dated_ticks.groupBy("id").agg(max_by("day", sort_key).alias("day"))
    return dated_ticks.join(latest_days, ["id", "day"], "left_semi")


def format_metric_cards(changes: DataFrame) -> DataFrame:
    """Format each row's label, price and change for display."""
    return changes.select(
        "id",
        card_label("id").alias("label"),
        format_price("last_price").alias("value_text"),
        format_change("delta_abs", "delta_pct").alias("delta_text"),
    )


def get_top_movers(ticks: DataFrame, limit: int = 10) -> DataFrame:
    """Return each day's top ``limit`` gainers and losers by percentage change. Ties are broken by ascending id."""
    delta_pct = col("delta_pct")
    rank = row_number().over(
        Window.partitionBy("day", "direction").orderBy(F.abs(delta_pct).desc(), "id")
    )
    return (
        get_open_and_last_prices(filter_positive_prices(ticks))
        .filter(delta_pct != 0)
        .withColumn("direction", when(delta_pct > 0, "up").otherwise("down"))
        .select(
            "day",
            "direction",
            rank.alias("place"),
            "id",
            "open_price",
            "last_price",
            "delta_pct",
        )
        .filter(col("place") <= limit)
    )


def _build_sort_key(order_by: Sequence[str]) -> Column:
    """Build a sort key. A single column is not wrapped in a struct, so Spark can use hash rather than sort aggregation."""
    return struct(*order_by) if len(order_by) > 1 else col(order_by[0])
