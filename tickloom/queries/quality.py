"""Data quality queries for ticks and asset identities."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import identity, quality, sessions, sketches
from tickloom.plans.lake import Lake
from tickloom.queries import sql_parts as sql
from tickloom.sources.archive import Archive


def tick_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid prices, invalid timestamps, missing names and duplicates in bronze for each asset."""
    return quality.count_quality_issues(Archive(spark, data_dir).bronze())


TICK_QUALITY_SQL = f"""
    SELECT id, count(*) AS row_count, count(*) - count(current_price) AS null_prices,
           count(*) FILTER (current_price <= 0) AS nonpositive_prices, count(*) - count(last_updated) AS null_times,
           count(last_updated) - count(instant) AS unreadable_times,
           count(*) - count(nullif(name, '')) AS missing_names,
           count(*) - count(DISTINCT [instant]) AS repeated_rows
    FROM (SELECT *, {sql.instant("last_updated")} AS instant FROM bronze_ticks) GROUP BY id
"""


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks whose duplicates have conflicting prices, along with the price retained in silver."""
    return quality.find_price_conflicts(Archive(spark, data_dir).bronze())


DUPLICATE_CONFLICTS_SQL = f"""
    SELECT id, last_updated, count(*) AS copies, count(DISTINCT [current_price]) AS distinct_prices,
           min(current_price) AS min_price, max(current_price) AS max_price,
           first(current_price ORDER BY kafka_timestamp, "partition", "offset", current_price) AS kept_price
    FROM {sql.typed_ticks_sql("bronze_ticks")} WHERE last_updated IS NOT NULL GROUP BY ALL HAVING distinct_prices > 1
"""


def late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-order tick counts and maximum lateness per asset, to help choose a lateness threshold."""
    return quality.compute_lateness_stats(Archive(spark, data_dir).bronze())


LATE_TICKS_SQL = f"""
    WITH reports AS (
        SELECT id, last_updated, epoch_us({sql.instant("kafka_timestamp")}) AS sent FROM {sql.typed_ticks_sql("bronze_ticks")}
    ), marked AS (
        SELECT *, max(last_updated) OVER sent_before AS mark
        FROM reports WHERE sent IS NOT NULL AND last_updated IS NOT NULL
        WINDOW sent_before AS (PARTITION BY id ORDER BY sent RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
    SELECT id, count(*) AS row_count, count(*) FILTER (last_updated < mark) AS late_rows,
           count(*) FILTER (last_updated::DATE < mark::DATE) AS earlier_day_rows,
           max(epoch_us(mark) - epoch_us(last_updated)) FILTER (last_updated < mark) / 1e6 AS max_behind_seconds
    FROM marked GROUP BY id
"""


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than one hour in each asset's feed, which the forecast's lag features silently skip."""
    return sessions.find_tick_gaps(Archive(spark, data_dir).silver())


FEED_GAPS_SQL = f"""
    SELECT id, lag(last_updated) OVER (PARTITION BY id ORDER BY last_updated) AS gap_start, last_updated AS gap_end,
           (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
           date_diff('hour', gap_start, gap_end) - 1 AS missing_hours
    FROM {sql.TIMESTAMPED_TICKS} QUALIFY gap_seconds > 3600
"""


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated price spikes that revert on the next tick."""
    return quality.find_price_spikes(Archive(spark, data_dir).silver())


PRICE_SPIKES_SQL = f"""
    SELECT id, last_updated, current_price, lag(current_price) OVER asset AS previous_price,
           lead(current_price) OVER asset AS next_price,
           CASE WHEN current_price > 2 * previous_price AND current_price > 2 * next_price THEN 'high'
                WHEN current_price < previous_price / 2 AND current_price < next_price / 2 THEN 'low' END AS direction
    FROM {sql.POSITIVE_PRICE_TICKS} WINDOW asset AS (PARTITION BY id ORDER BY last_updated) QUALIFY direction IS NOT NULL
"""


def asset_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the asset table, an SCD Type 2 history of each id's name and symbol."""
    assets = Lake.scratch(spark).assets
    assets.overwrite(identity.build_name_history(Archive(spark, data_dir).silver()))
    return assets.read()


ASSET_NAME_HISTORY_SQL = f"""
    WITH marked AS (
        SELECT *, [name, symbol] IS DISTINCT FROM lag([name, symbol]) OVER asset AS starts
        FROM {sql.TIMESTAMPED_TICKS} WHERE name IS NOT NULL WINDOW asset AS (PARTITION BY id ORDER BY last_updated)
    )
    SELECT id, version, name, symbol, min(last_updated) AS valid_from,
           lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to, count(*) AS ticks
    FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY id ORDER BY last_updated) AS version FROM marked)
    GROUP BY id, version, name, symbol
"""


def shared_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by multiple assets, which collide in gold, and count the affected hourly means."""
    return identity.find_shared_names(Archive(spark, data_dir).silver())


SHARED_NAMES_SQL = f"""
    WITH named AS (
        SELECT name, id, date_trunc('hour', last_updated) AS hour,
               count(DISTINCT id) OVER (PARTITION BY name, hour) > 1 AS mixed
        FROM {sql.PRICED_TICKS} WHERE name IS NOT NULL
    )
    SELECT name, list(DISTINCT id ORDER BY id) AS ids, count(*) AS ticks, count(DISTINCT hour) AS hour_count,
           count(DISTINCT hour) FILTER (mixed) AS mixed_hours
    FROM named GROUP BY name HAVING len(ids) > 1
"""


def asset_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group asset ids into connected components linked by renames, id changes and shared names."""
    return identity.resolve_identity_groups(Archive(spark, data_dir).silver())


ASSET_IDENTITY_GROUPS_SQL = """
    WITH RECURSIVE uses AS (SELECT DISTINCT id, name FROM tick_history WHERE id <> '' AND name <> ''),
    reach AS (
        SELECT id, id AS other FROM uses
        UNION SELECT reach.id, b.id FROM reach JOIN uses a ON a.id = other JOIN uses b ON a.name = b.name
    ),
    members AS (SELECT id, min(other) AS group_id FROM reach GROUP BY id),
    sizes AS (
        SELECT group_id, count(DISTINCT id) AS group_ids, count(DISTINCT name) AS group_names
        FROM members JOIN uses USING (id) GROUP BY group_id
    )
    SELECT id, group_id, group_ids, group_names FROM members JOIN sizes USING (group_id)
"""


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each asset's daily 5th to 95th percentile price band, which is robust to isolated spikes."""
    return sketches.estimate_price_percentiles(Archive(spark, data_dir).silver())


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of quote-to-message and message-to-landing latency."""
    return sketches.estimate_latency_percentiles(Archive(spark, data_dir).bronze())


def approx_distinct_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall counts of bronze's distinct assets and of the ticks silver will retain."""
    return sketches.estimate_distinct_counts(Archive(spark, data_dir).bronze())
