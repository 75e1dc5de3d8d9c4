"""Queries for price change, risk and correlation indicators."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import indicators
from tickloom.queries import sql_parts as sql
from tickloom.queries.lead_asset import LEAD_ID
from tickloom.sources.archive import Archive


def rolling_24h_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns each tick's percentage change from the asset's price as of 24 hours earlier."""
    return indicators.rolling_change(Archive(spark, data_dir).silver())


ROLLING_24H_CHANGE_SQL = f"""
    SELECT t.id, t.last_updated, t.current_price, base.last_updated AS base_time, base.current_price AS base_price,
           (t.current_price - base_price) / nullif(base_price, 0) * 100 AS delta_pct
    FROM {sql.PRICED_TICKS} t
    ASOF LEFT JOIN {sql.PRICED_TICKS} base ON t.id = base.id AND t.last_updated - INTERVAL 24 HOURS >= base.last_updated
"""


def price_in_lead_asset(
    spark: SparkSession, data_dir: str, lead_id: str = LEAD_ID
) -> DataFrame:
    """Converts other assets' tick prices to units of the lead asset, using its latest price in the preceding hour."""
    return indicators.compute_relative_prices(
        Archive(spark, data_dir).silver(), lead_id
    )


PRICE_IN_LEAD_ASSET_SQL = f"""
    SELECT t.id, t.last_updated, t.current_price,
           if(unit.last_updated >= t.last_updated - INTERVAL 1 HOUR, unit.last_updated, NULL) AS lead_time,
           if(lead_time IS NULL, NULL, unit.current_price) AS lead_price, t.current_price / lead_price AS relative_price
    FROM (FROM {sql.PRICED_TICKS} WHERE id <> '{LEAD_ID}') t
    ASOF LEFT JOIN (FROM {sql.POSITIVE_PRICE_TICKS} WHERE id = '{LEAD_ID}') unit ON t.last_updated >= unit.last_updated
"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns each asset's maximum drawdown (largest peak-to-trough decline)."""
    return indicators.compute_max_drawdowns(Archive(spark, data_dir).silver())


MAX_DRAWDOWN_SQL = f"""
    WITH peaks AS (
        SELECT *, max(current_price) OVER (PARTITION BY id ORDER BY last_updated) AS peak_price FROM {sql.POSITIVE_PRICE_TICKS}
    )
    SELECT id, min(last_updated) OVER (PARTITION BY id, peak_price) AS peak_time, peak_price,
           last_updated AS trough_time, current_price AS trough_price,
           (peak_price - current_price) / peak_price * 100 AS drawdown_pct
    FROM peaks QUALIFY row_number() OVER (PARTITION BY id ORDER BY current_price / peak_price, last_updated) = 1
"""


def daily_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns each asset's daily realised volatility and price range."""
    return indicators.compute_realised_volatility(Archive(spark, data_dir).silver())


DAILY_VOLATILITY_SQL = f"""
    SELECT id, day, count(gain) AS return_count, 100 * sqrt(sum(gain * gain)) AS volatility_pct,
           (max(current_price) - min(current_price)) / min(current_price) * 100 AS range_pct
    FROM (
        SELECT *, last_updated::DATE AS day,
               ln(current_price / lag(current_price) OVER (PARTITION BY id, day ORDER BY last_updated)) AS gain
        FROM {sql.POSITIVE_PRICE_TICKS}
    )
    GROUP BY ALL
"""


def watch_list_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes the correlation of each asset's hourly returns with those of each watch list asset."""
    archive = Archive(spark, data_dir)
    return indicators.compute_watch_list_correlations(
        archive.silver(), archive.watch_list()
    )


WATCH_LIST_CORRELATION_SQL = f"""
    WITH closes AS (
        SELECT id, date_trunc('hour', last_updated) AS hour, arg_max(current_price, last_updated) AS price
        FROM {sql.POSITIVE_PRICE_TICKS} GROUP BY ALL
    ), gains AS (
        SELECT c.id, c.hour, ln(c.price / before.price) AS gain
        FROM closes c JOIN closes before ON c.id = before.id AND c.hour = before.hour + INTERVAL 1 HOUR
    )
    SELECT a.id, w.id AS watched_id, count(*) AS shared_hours,
           if(count(DISTINCT a.gain) > 1 AND count(DISTINCT w.gain) > 1, corr(a.gain, w.gain), NULL) AS correlation,
           if(count(DISTINCT w.gain) > 1, regr_slope(a.gain, w.gain), NULL) AS beta
    FROM gains a JOIN gains w ON a.hour = w.hour AND a.id <> w.id
    WHERE w.id IN (SELECT id FROM watch_list) GROUP BY a.id, w.id HAVING shared_hours >= 24
"""
