"""Queries for hourly mean prices and related aggregates."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import hourly
from tickloom.queries import sql_parts as sql
from tickloom.sources.archive import Archive

_NAMED_HOURS = f"""(
    SELECT name, date_trunc('hour', last_updated) AS hour, avg(current_price) AS avg_price, count(*) AS ticks
    FROM {sql.PRICED_TICKS} WHERE name IS NOT NULL GROUP BY ALL
)"""


def hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the mean price per asset name for each hour in which it has ticks."""
    return hourly.compute_hourly_means_from_silver(Archive(spark, data_dir).silver())


HOURLY_MEAN_SQL = f"""
    SELECT name, {sql.HOUR_LABEL} AS date_hour_ref, avg(current_price) AS avg_price, count(*) AS ticks,
           count(current_price) AS priced_ticks
    FROM {sql.SILVER} GROUP BY ALL
"""


def hourly_grid_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns forward-filled hourly means per asset name, so that consecutive rows are always one hour apart."""
    return hourly.forward_fill_hourly_means(Archive(spark, data_dir).silver())


HOURLY_GRID_FILLED_SQL = f"""
    WITH seen AS {_NAMED_HOURS},
    grid AS (
        SELECT name, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS slot FROM seen GROUP BY name
    )
    SELECT grid.name, strftime(slot, '%Y-%m-%d %H') AS date_hour_ref, avg_price, if(slot = hour, ticks, 0) AS ticks,
           date_diff('hour', hour, slot) AS hours_stale
    FROM grid ASOF JOIN seen ON grid.name = seen.name AND slot >= hour
"""


def moving_average_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the trailing 24-hour average, low and high of the hourly means per asset name."""
    return hourly.compute_moving_average(Archive(spark, data_dir).silver())


MOVING_AVERAGE_24H_SQL = f"""
    SELECT name, strftime(hour, '%Y-%m-%d %H') AS date_hour_ref, avg_price, (count(*) OVER recent)::INT AS hours_used,
           avg(avg_price) OVER recent AS moving_avg, min(avg_price) OVER recent AS moving_low,
           max(avg_price) OVER recent AS moving_high
    FROM {_NAMED_HOURS} WINDOW recent AS (PARTITION BY name ORDER BY hour RANGE INTERVAL 23 HOURS PRECEDING)
"""


def time_weighted_hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns hourly means weighted by how long each price was in effect, to avoid bias from uneven polling."""
    return hourly.compute_time_weighted_means(Archive(spark, data_dir).silver())


TIME_WEIGHTED_HOURLY_MEAN_SQL = f"""
    WITH standing AS (
        SELECT id, current_price, last_updated AS since, date_trunc('hour', last_updated) AS hour,
               coalesce(lead(last_updated) OVER asset, hour + INTERVAL 1 HOUR) AS until
        FROM {sql.PRICED_TICKS} WINDOW asset AS (PARTITION BY id ORDER BY last_updated)
    ), parts AS (
        SELECT h.id, h.hour, current_price,
               epoch_us(least(until, h.hour + INTERVAL 1 HOUR)) - epoch_us(greatest(since, h.hour)) AS micros
        FROM (SELECT DISTINCT id, hour FROM standing) h
        JOIN standing s ON s.id = h.id AND since < h.hour + INTERVAL 1 HOUR AND until > h.hour
    )
    SELECT id, strftime(hour, '%Y-%m-%d %H') AS date_hour_ref,
           sum(current_price * micros) / sum(micros) AS weighted_price, sum(micros) / 1e6 AS covered_seconds
    FROM parts GROUP BY ALL
"""


def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns hourly and daily OHLC candles for each asset, including the mean price."""
    return hourly.build_candles(Archive(spark, data_dir).silver())


PRICE_CANDLES_SQL = f"""
    SELECT id, grain, date_trunc(grain, last_updated) AS period_start,
           arg_min(current_price, last_updated) AS open_price,
           max(current_price) AS high_price, min(current_price) AS low_price,
           arg_max(current_price, last_updated) AS close_price, avg(current_price) AS avg_price, count(*) AS ticks
    FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM {sql.PRICED_TICKS}) GROUP BY ALL
"""
