"""Data quality checks for ticks: missing values, duplicates, out-of-order arrivals and price outliers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    col,
    count,
    count_if,
    dense_rank,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    unix_micros,
    when,
    xxhash64,
)

from tickloom.functions.expressions import evaluate_once, nulls_last
from tickloom.functions.times import parse_iso_timestamp, seconds_between, utc_date
from tickloom.operators.layers import with_parsed_timestamp
from tickloom.operators.selection import filter_positive_prices, filter_timestamped
from tickloom.operators.series import SegmentedSeries
from tickloom.session import get_shuffle_partitions
from tickloom.sources.scratch import materialize

# Skew is detected per hash bucket of ids, so the collected result stays small regardless of id cardinality.
_NUM_ID_BUCKETS = 16


def count_quality_issues(bronze: DataFrame) -> DataFrame:
    """Count each id's bronze rows by type of quality issue, including the duplicates that silver will drop."""
    price = col("current_price")
    raw_timestamp = col("last_updated")
    checks = {
        "null_prices": price.isNull(),
        "nonpositive_prices": price <= 0,
        "null_times": raw_timestamp.isNull(),
        "unreadable_times": raw_timestamp.isNotNull() & col("instant").isNull(),
        "missing_names": col("name").isNull() | (col("name") == ""),
    }
    return (
        bronze.withColumn("instant", evaluate_once(parse_iso_timestamp(raw_timestamp)))
        .groupBy("id", "instant")
        .agg(
            count("*").alias("row_count"),
            *[count_if(condition).alias(name) for name, condition in checks.items()]
        )
        .withColumn("repeated_rows", col("row_count") - 1)
        .groupBy("id")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("row_count", *checks, "repeated_rows")
            ]
        )
    )


def find_price_conflicts(bronze: DataFrame) -> DataFrame:
    """Find ticks whose duplicates have conflicting prices (counting null as a price), and the price silver keeps.

    Ticks with only one or two records gain little from pre-aggregation, so they are shuffled once, by tick key. Skewed
    buckets are pre-aggregated by price. That takes two shuffles, but no task receives all of a tick's records.
    """
    price = col("current_price")
    send_order = nulls_last(["kafka_timestamp", "partition", "offset"])
    is_skewed = _in_skewed_bucket(bronze)
    # Adding zero normalises a price of -0.0 to 0.0, matching the behaviour of groupBy.
    ranked = (
        filter_timestamped(with_parsed_timestamp(bronze.filter(~is_skewed)))
        .withColumn(
            "price_rank",
            dense_rank().over(Window.partitionBy("last_updated", "id").orderBy(price)),
        )
        .withColumns(
            {"current_price": price + 0.0, "copies": lit(1), "sent": send_order}
        )
    )
    pre_aggregated = (
        filter_timestamped(with_parsed_timestamp(bronze.filter(is_skewed)))
        .groupBy("last_updated", "id", price)
        .agg(count("*").alias("copies"), F.min(send_order).alias("sent"))
    )
    return _aggregate_conflicts(ranked, F.max("price_rank").cast("long")).unionByName(
        _aggregate_conflicts(pre_aggregated, count("*"))
    )


def compute_lateness_stats(bronze: DataFrame) -> DataFrame:
    """Compute late tick counts and maximum lateness per id. A tick is late if a newer one was sent strictly earlier."""
    event_time = col("last_updated")
    high_watermark = col("mark")
    record_count = col("copies")
    arrivals = materialize(
        with_parsed_timestamp(
            filter_timestamped(with_parsed_timestamp(bronze)), "kafka_timestamp"
        )
        .filter(col("kafka_timestamp").isNotNull())
        .groupBy("id", unix_micros("kafka_timestamp").alias("sent"), "last_updated")
        .agg(count("*").alias("copies"))
    )
    watermarked = SegmentedSeries(arrivals, position="sent").with_running_max(
        event_time, "mark", strictly_before=True
    )
    return watermarked.groupBy("id").agg(
        F.sum(record_count).alias("row_count"),
        F.sum(when(event_time < high_watermark, record_count).otherwise(0)).alias(
            "late_rows"
        ),
        F.sum(
            when(
                utc_date(event_time) < utc_date(high_watermark), record_count
            ).otherwise(0)
        ).alias("earlier_day_rows"),
        F.max(
            when(
                event_time < high_watermark, seconds_between(event_time, high_watermark)
            )
        ).alias("max_behind_seconds"),
    )


def find_price_spikes(silver: DataFrame, factor: float = 2.0) -> DataFrame:
    """Find ticks priced more than ``factor`` times above or below both adjacent ticks. Both must exist."""
    ticks = filter_positive_prices(silver).select("id", "last_updated", "current_price")
    ticks = SegmentedSeries(ticks).with_neighbours(
        "current_price", "previous_price", "next_price"
    )
    price = col("current_price")
    neighbour_cols = ("previous_price", "next_price")
    is_high = price > greatest(*neighbour_cols) * factor
    is_low = price < least(*neighbour_cols) / factor
    direction = when(is_high, "high").when(is_low, "low")
    return ticks.select(
        "id", "last_updated", price, *neighbour_cols, direction.alias("direction")
    ).dropna()


def _aggregate_conflicts(prices: DataFrame, distinct_price_count: Column) -> DataFrame:
    """Summarise ticks with multiple prices. Each input row represents ``copies`` records and their minimum ``sent``."""
    price = col("current_price")
    return (
        prices.groupBy("last_updated", "id")
        .agg(
            F.sum("copies").alias("copies"),
            distinct_price_count.alias("distinct_prices"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
            min_by(price, nulls_last(["sent", price])).alias("kept_price"),
        )
        .filter(col("distinct_prices") > 1)
        .select(
            "id",
            "last_updated",
            "copies",
            "distinct_prices",
            "min_price",
            "max_price",
            "kept_price",
        )
    )


def _in_skewed_bucket(bronze: DataFrame) -> Column:
    """Check whether shuffling a row's id bucket by tick would give any task over twice as many records as ticks.

    This scans two columns without parsing timestamps. The estimate affects only the query plan, never the result.
    """
    id_bucket = pmod(F.hash("id"), lit(_NUM_ID_BUCKETS))
    tick_hash = xxhash64("id", "last_updated")
    buckets = (
        filter_timestamped(bronze)
        .groupBy(
            id_bucket.alias("id_group"),
            pmod(tick_hash, lit(get_shuffle_partitions(bronze.sparkSession))),
        )
        .agg(
            (count("*") > 2 * approx_count_distinct(tick_hash, rsd=0.1)).alias(
                "is_crowded"
            )
        )
        .groupBy("id_group")
        .agg(bool_or("is_crowded"))
        .collect()
    )
    skewed_buckets = [bucket for bucket, is_skewed in buckets if is_skewed]
    # A constant predicate lets Spark eliminate the scan that would return no rows.
    return (
        lit(True)
        if len(skewed_buckets) == len(buckets)
        else id_bucket.isin(skewed_buckets)
    )
