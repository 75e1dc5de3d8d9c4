"""Exponential smoothing, ``s[n] = weight * p[n] + (1 - weight) * s[n-1]``, implemented with window sums."""

from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, lit, min_by, row_number

from tickloom.functions.expressions import floor_div
from tickloom.operators.selection import filter_priced
from tickloom.operators.series import SegmentedSeries

_DECAY_PER_BLOCK = 1e-100

# A term decayed over more than this many full blocks underflows a double.
_LOOKBACK_BLOCKS = 3


def smooth(silver: DataFrame, weight: float = 0.1) -> DataFrame:
    """Compute each asset's exponentially weighted moving average (EWMA), seeded with its first price and never reset.

    Each segment is smoothed from an initial value of zero, then its actual initial value is added with decay applied.
    """
    if not 0 < weight < 1:
        raise ValueError(f"weight must lie strictly between 0 and 1, not {weight}")
    series = SegmentedSeries(
        filter_priced(silver).select("id", "last_updated", "current_price")
    )
    decay = 1 - weight
    price = col("current_price")
    ticks = series.rows.join(
        _compute_segment_initial_values(series, weight), series.segment_key, "left"
    ).withColumns(
        {
            "step": row_number().over(series.within),
            "entry": coalesce("entry", first(price).over(series.within)),
        }
    )
    smoothed = col("faded_sum") + col("entry") * F.pow(lit(decay), "step")
    ticks = _with_decayed_sum(ticks, series.segment_key, price * weight, decay)
    return ticks.select("id", "last_updated", price, smoothed.alias("smoothed"))


def _compute_segment_initial_values(
    series: SegmentedSeries, weight: float
) -> DataFrame:
    """Compute the initial EWMA of each segment after a series' first, by applying the recurrence at segment level."""
    price, decay = col("current_price"), 1 - weight
    remaining_ticks = (
        row_number().over(
            Window.partitionBy(series.segment_key).orderBy(series.position.desc())
        )
        - 1
    )
    segments = (
        series.cut_rows.withColumn(
            "share_of_end", price * weight * F.pow(lit(decay), remaining_ticks)
        )
        .groupBy(series.segment_key)
        .agg(
            count("*").alias("ticks"),
            F.sum("share_of_end").alias("own_end"),
            min_by(price, series.position).alias("first_price"),
        )
        .withColumns(
            {
                "step": F.sum("ticks").over(series.across),
                "start": first("first_price").over(series.across),
            }
        )
    )
    final_value = col("faded_sum") + col("start") * F.pow(lit(decay), "step")
    segments = _with_decayed_sum(segments, ["id"], col("own_end"), decay)
    return segments.select(
        *series.segment_key, F.lag(final_value).over(series.across).alias("entry")
    )


def _with_decayed_sum(
    df: DataFrame, keys: Sequence[str], value: Column, decay: float
) -> DataFrame:
    """Add ``faded_sum``, the running sum of ``value`` with each term multiplied by ``decay`` per unit of ``step``.

    Dividing each term by ``decay ** step`` reduces this to a plain running sum. The quotient would overflow on a long
    series, so the exponent resets in each block and the sums of preceding blocks are rescaled and added.
    """
    block_size = max(1, int(log(_DECAY_PER_BLOCK) / log(decay)))
    decay_factor = F.pow(lit(decay), col("step") % block_size)
    total = F.sum("term").over(Window.partitionBy(*keys, "block").orderBy("step"))
    for lag in range(1, _LOOKBACK_BLOCKS + 1):
        lagged_block_sum = F.sum("term").over(
            Window.partitionBy(*keys).orderBy("block").rangeBetween(-lag, -lag)
        )
        total += coalesce(lagged_block_sum, lit(0.0)) * decay ** (lag * block_size)
    terms = df.withColumns(
        {"block": floor_div("step", block_size), "term": value / decay_factor}
    )
    return terms.withColumn("faded_sum", total * decay_factor)
