"""Row selection by asset, column value or rank."""

from collections.abc import Collection, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    timestamp_micros,
    unix_micros,
)

from tickloom.functions.expressions import null_safe_isin
from tickloom.functions.times import HOUR, epoch_hour

# Hours since the epoch, with ``None`` for ticks that have a null timestamp.
type Hours = Collection[int | None]

_MAX_FILTER_RANGES = 16


def filter_assets(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Keep rows where ``column`` (the asset id or name) exactly matches one of ``values``."""
    return df.filter(col(column).isin(list(values)))


def join_watch_list(df: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Inner join with the watch list on id, adding its columns."""
    return df.join(watch_list, "id")


def join_watch_list_with_pushdown(
    df: DataFrame, watch_list: DataFrame, max_pushdown_ids: int = 1000
) -> DataFrame:
    """Apply :func:`join_watch_list` to a large table, pushing down lists of up to ``max_pushdown_ids`` as a filter."""
    ids = [
        asset_id for (asset_id,) in watch_list.select("id").take(max_pushdown_ids + 1)
    ]
    return join_watch_list(
        filter_assets(df, "id", ids) if len(ids) <= max_pushdown_ids else df, watch_list
    )


def filter_timestamped(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a non-null timestamp."""
    return ticks.filter(col("last_updated").isNotNull())


def filter_priced(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a non-null timestamp and price."""
    return filter_timestamped(ticks).filter(col("current_price").isNotNull())


def filter_positive_prices(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a non-null timestamp and a positive price, as required for ratios and logarithms."""
    return filter_timestamped(ticks).filter(col("current_price") > 0)


def build_time_pruning_filter(ticks: DataFrame) -> Column:
    """Build a predicate that covers all timestamps in ``ticks`` and lets a scan skip row groups.

    The min/max ranges of ``last_updated`` for each hour are merged into a few ranges, split at the widest gaps.
    """
    event_time = col("last_updated")
    hourly_bounds = (
        ticks.groupBy(epoch_hour(event_time))
        .agg(unix_micros(F.min(event_time)), unix_micros(F.max(event_time)))
        .collect()
    )
    spans = sorted((start, end) for _, start, end in hourly_bounds if start is not None)
    return _build_range_filter(spans, or_null=len(spans) < len(hourly_bounds))


def build_hour_pruning_filter(hours: Hours) -> Column:
    """Build a predicate that covers all silver ticks in ``hours`` and prunes date partitions and row groups."""
    spans = sorted(
        (hour * HOUR, (hour + 1) * HOUR - 1) for hour in hours if hour is not None
    )
    dates = [
        None if day is None else date_from_unix_date(lit(day))
        for day in hours_to_epoch_days(hours)
    ]
    return _build_range_filter(spans, or_null=None in hours) & null_safe_isin(
        "last_updated_date", dates
    )


def hours_to_epoch_days(hours: Hours) -> set[int | None]:
    """Convert epoch hours to the set of epoch days that contain them."""
    return {None if hour is None else hour // 24 for hour in hours}


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key, treating null keys as equal.

    Spark applies the limit in each map task before the shuffle, so a skewed key is not a bottleneck.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("place_in_key", row_number)
        .filter(col("place_in_key") == 1)
        .drop("place_in_key")
    )


def get_top_n_ranked(
    df: DataFrame, order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows with a 1-based ``row_rank``. Each task emits at most ``limit`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("row_rank"), "*")
    )


def _build_range_filter(spans: Sequence[tuple[int, int]], or_null: bool) -> Column:
    """Cover sorted microsecond spans with a few range predicates on ``last_updated``, excluding the widest gaps."""
    event_time = col("last_updated")
    indices_by_gap = sorted(
        range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0]
    )
    condition = event_time.isNull() if or_null else lit(False)
    for start, end in pairwise(
        sorted({0, *indices_by_gap[: _MAX_FILTER_RANGES - 1], len(spans)})
    ):
        condition |= event_time.between(
            *(
                timestamp_micros(lit(bound))
                for bound in (spans[start][0], spans[end - 1][1])
            )
        )
    return condition
