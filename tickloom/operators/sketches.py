"""Approximate statistics using mergeable sketches, which keep task memory bounded regardless of group size."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from tickloom.functions.expressions import alias_columns
from tickloom.functions.times import parse_iso_timestamp, seconds_between, utc_date
from tickloom.operators.layers import with_parsed_timestamp
from tickloom.operators.selection import filter_priced, filter_timestamped


def estimate_price_percentiles(silver: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate the p50, p05 and p95 prices per id and day, with a rank error of at most 1/``accuracy``."""
    quantiles = _approx_quantile_columns(
        "current_price", {"p05": 0.05, "p50": 0.5, "p95": 0.95}, accuracy
    )
    by_asset_day = filter_priced(silver).groupBy(
        "id", utc_date("last_updated").alias("day")
    )
    return by_asset_day.agg(count("*").alias("ticks"), *quantiles)


def estimate_latency_percentiles(
    bronze: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate daily latency percentiles in seconds: quote to message (source) and message to raw folder (landing)."""
    sent_at = col("kafka_timestamp")
    latencies = with_parsed_timestamp(bronze, "kafka_timestamp").select(
        utc_date(sent_at).alias("day"),
        seconds_between(parse_iso_timestamp("last_updated"), sent_at).alias("source"),
        seconds_between(sent_at, parse_iso_timestamp("ingested_at")).alias("landing"),
    )
    quantiles = _approx_quantile_columns(
        "seconds", {"p50": 0.5, "p95": 0.95, "p99": 0.99}, accuracy
    )
    return (
        latencies.unpivot("day", ["source", "landing"], "stage", "seconds")
        .filter(col("seconds").isNotNull())
        .groupBy("day", "stage")
        .agg(
            count("*").alias("row_count"),
            *quantiles,
            F.max("seconds").alias("max_seconds"),
        )
    )


def estimate_distinct_counts(bronze: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the number of distinct assets and ticks that silver will keep, per day and for ``all`` days.

    Each day has HyperLogLog sketches of ``2 ** precision`` registers, for a standard error of 0.8% at the default.
    Overall counts come from the union of the daily sketches, so bronze is read once.
    """
    hash_cols = {
        "assets": xxhash64("id"),
        "distinct_ticks": xxhash64("id", "last_updated"),
    }
    daily_sketches = (
        filter_timestamped(with_parsed_timestamp(bronze))
        .select(utc_date("last_updated").alias("day"), *alias_columns(hash_cols))
        .groupBy("day")
        .agg(
            count("*").alias("row_count"),
            *[hll_sketch_agg(name, precision).alias(name) for name in hash_cols],
        )
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in hash_cols
    ]
    return (
        daily_sketches.withColumn(
            "period", explode(array(col("day").cast("string"), lit("all")))
        )
        .groupBy("period")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def _approx_quantile_columns(
    column: str, probabilities: Mapping[str, float], accuracy: int
) -> list[Column]:
    """Return one column per quantile, all computed from a single shared sketch."""
    sketch = percentile_approx(column, list(probabilities.values()), accuracy)
    return [sketch[i].alias(name) for i, name in enumerate(probabilities)]
