"""Queries for daily metrics, cards and charts over the tick history."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import charts, daily, history, smoothing
from tickloom.operators.market_index import compute_chained_index
from tickloom.operators.selection import join_watch_list_with_pushdown
from tickloom.operators.snapshots import decode_valid_ticks
from tickloom.queries import sql_parts as sql
from tickloom.schemas import ARRIVAL_ORDER, TICK_SCHEMA
from tickloom.sources.archive import Archive


def watch_list_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full tick history of the assets on the watch list."""
    archive = Archive(spark, data_dir)
    watched_ticks = join_watch_list_with_pushdown(
        archive.silver(), archive.watch_list()
    )
    return watched_ticks.select("id", "last_updated", "slot", "name", "current_price")


WATCH_LIST_TICKS_SQL = f"""
    SELECT id, last_updated, slot, name, current_price FROM {sql.SILVER} JOIN watch_list USING (id)
"""


def extend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the tick history with unpublished quotes, filling columns missing from either side with nulls."""
    archive = Archive(spark, data_dir)
    stored_ticks = archive.silver().select(*TICK_SCHEMA.names, "processed_to_silver")
    return history.union_history(
        stored_ticks, history.responses_to_ticks(archive.responses())
    )


_QUOTES = """(
    SELECT quote.* FROM (SELECT unnest(quotes) AS quote FROM api_responses WHERE status_code = 200)
    WHERE quote IS NOT NULL
)"""
EXTEND_HISTORY_SQL = f"""
    SELECT id, symbol, name, current_price, timezone('UTC', last_updated) AS last_updated,
           timezone('UTC', processed_to_silver) AS processed_to_silver
    FROM tick_history UNION ALL BY NAME SELECT * FROM {sql.typed_ticks_sql(_QUOTES)}
"""


def latest_day_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks from each asset's most recent day."""
    ticks = daily.filter_to_latest_day(Archive(spark, data_dir).silver())
    return ticks.select("id", "last_updated", "day", "current_price")


LATEST_DAY_TICKS_SQL = f"""
    SELECT id, last_updated, last_updated::DATE AS day, current_price
    FROM {sql.TIMESTAMPED_TICKS} QUALIFY day = max(day) OVER (PARTITION BY id)
"""


def daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open, last price and change per asset and day."""
    return daily.compute_daily_changes(Archive(spark, data_dir).silver())


def _daily_change_sql(ticks: str) -> str:
    return f"""(
        SELECT id, last_updated::DATE AS day, first(current_price ORDER BY last_updated) AS open_price,
               last(current_price ORDER BY last_updated) AS last_price, {sql.PRICE_CHANGE_COLUMNS}, count(*) AS ticks
        FROM {ticks} GROUP BY id, day
    )"""


DAILY_CHANGE_SQL = f"SELECT *, day = max(day) OVER (PARTITION BY id) AS is_latest FROM {_daily_change_sql(sql.TIMESTAMPED_TICKS)}"


def daily_change_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's current daily change based on arrival order, including late ticks."""
    return daily.compute_latest_daily_change(
        decode_valid_ticks(Archive(spark, data_dir).messages()), ARRIVAL_ORDER
    )


DAILY_CHANGE_BY_ARRIVAL_SQL = (
    f"SELECT * FROM {sql.change_by_arrival_sql(sql.VALID_TICKS)}"
)


def metric_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted metric card text for each asset's latest day."""
    return daily.format_metric_cards(
        daily.compute_latest_daily_change(Archive(spark, data_dir).silver())
    )


METRIC_CARDS_SQL = f"""
    SELECT id, upper(id) || ' (Hoje)' AS label, format('R$ {{:,.2f}}', last_price) AS value_text,
           format('{{:,.2f}} ({{:.2f}}%)', delta_abs, delta_pct) AS delta_text
    FROM ({DAILY_CHANGE_SQL}) WHERE is_latest
"""


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day."""
    return daily.get_top_movers(Archive(spark, data_dir).silver())


TOP_MOVERS_SQL = f"""
    SELECT day, if(delta_pct > 0, 'up', 'down') AS direction,
           row_number() OVER (PARTITION BY day, delta_pct > 0 ORDER BY abs(delta_pct) DESC, id)::INT AS place,
           id, open_price, last_price, delta_pct
    FROM {_daily_change_sql(sql.POSITIVE_PRICE_TICKS)} WHERE delta_pct <> 0 QUALIFY place <= 10
"""


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an hourly market-cap-weighted index of all assets on the topic, with a base value of 100."""
    return compute_chained_index(Archive(spark, data_dir).messages())


MARKET_INDEX_SQL = f"""
    WITH closes AS (
        SELECT id, {sql.HOUR_LABEL} AS date_hour_ref, dense_rank() OVER (ORDER BY date_hour_ref) AS place,
               current_price, market_cap
        FROM {sql.typed_ticks_sql(sql.MARKET_CAP_TICKS)}
        WHERE id IS NOT NULL AND last_updated IS NOT NULL AND current_price > 0 AND market_cap > 0
        QUALIFY row_number() OVER (PARTITION BY id, date_hour_ref ORDER BY last_updated DESC, {sql.ARRIVAL_ORDER_ASC}) = 1
    ), hours AS (
        SELECT a.date_hour_ref, count(*) AS assets, count(b.id) AS matched_assets,
               sum(a.market_cap) AS total_market_cap,
               sum(b.market_cap * a.current_price / b.current_price) / sum(b.market_cap) AS ratio
        FROM closes a LEFT JOIN closes b ON a.id = b.id AND a.place = b.place + 1 GROUP BY ALL
    )
    SELECT * EXCLUDE (ratio), 100 * product(coalesce(ratio, 1)) OVER (ORDER BY date_hour_ref) AS index_level FROM hours
"""


def price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's full price history as numbered chart points."""
    return charts.numbered_points(Archive(spark, data_dir).silver())


PRICE_SERIES_SQL = f"""
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY last_updated) AS point, last_updated, current_price,
           {sql.CHART_TITLE} AS title
    FROM {sql.TIMESTAMPED_TICKS}
"""


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each asset's history to at most 1,000 points, preserving endpoints and extrema."""
    return charts.downsample(Archive(spark, data_dir).silver())


CHART_DOWNSAMPLE_SQL = f"""
    WITH placed AS (
        SELECT id, last_updated,
               ((t - min(t) OVER asset) * 250 // (max(t) OVER asset - min(t) OVER asset + 1))::INT AS bucket,
               current_price
        FROM (SELECT *, epoch_us(last_updated)::HUGEINT AS t FROM {sql.PRICED_TICKS}) WINDOW asset AS (PARTITION BY id)
    )
    SELECT * FROM placed QUALIFY 1 IN (
        row_number() OVER (PARTITION BY id, bucket ORDER BY last_updated),
        row_number() OVER (PARTITION BY id, bucket ORDER BY last_updated DESC),
        row_number() OVER (PARTITION BY id, bucket ORDER BY current_price, last_updated),
        row_number() OVER (PARTITION BY id, bucket ORDER BY current_price DESC, last_updated)
    )
"""


def smoothed_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponential moving average of each asset's price."""
    return smoothing.smooth(Archive(spark, data_dir).silver())


SMOOTHED_PRICE_SQL = f"""
    SELECT id, last_updated, current_price,
           list_reduce(so_far, lambda line, price: 0.1 * price + 0.9 * line) AS smoothed
    FROM (SELECT *, list(current_price) OVER (PARTITION BY id ORDER BY last_updated) AS so_far FROM {sql.PRICED_TICKS})
"""
