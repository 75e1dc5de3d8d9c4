"""Queries that run a streaming job over all retained topic messages and return its final stored output."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.forecast.next_hour import fit_and_save_model
from tickloom.operators.layers import to_gold
from tickloom.plans.lake import Lake
from tickloom.queries import sql_parts as sql
from tickloom.queries.lead_asset import LEAD_NAME
from tickloom.sources.archive import Archive
from tickloom.sources.replay import replay_in_arrival_order
from tickloom.streaming.alerts import PriceAlerts
from tickloom.streaming.daily import DailyChange, DailyClose
from tickloom.streaming.latest_price import LatestPrices
from tickloom.streaming.monitor import LiveMonitor
from tickloom.streaming.ranges import SlidingRanges
from tickloom.streaming.running import AVAILABLE_NOW, StreamJob
from tickloom.streaming.sessions import FeedSessions
from tickloom.streaming.silver import LiveForecasts, LiveHourlyMeans, LiveSilver

_MONITORED = f"""(
    SELECT * FROM (FROM {sql.typed_ticks_sql(sql.DECODED_TICKS)} ORDER BY {sql.ARRIVAL_ORDER_DESC} LIMIT 1000)
    JOIN watch_list USING (id)
)"""


def live_monitor_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitor's cards: each watched asset's open, last price and change within the last 1,000 ticks."""
    return _run_live_monitor(spark, data_dir).cards.read_or_empty()


LIVE_MONITOR_CARDS_SQL = (
    f"SELECT * EXCLUDE (set_back) FROM {sql.change_by_arrival_sql(_MONITORED)}"
)


def live_monitor_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitor's chart points for each watched asset within the last 1,000 ticks."""
    return _run_live_monitor(spark, data_dir).charts.read_or_empty()


LIVE_MONITOR_CHARTS_SQL = f"""
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY {sql.ARRIVAL_ORDER_ASC}) AS point, last_updated, current_price,
           {sql.CHART_TITLE} AS title, color
    FROM {_MONITORED}
"""


def stream_daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's open, last price and change for its latest day, based on event time."""
    return _run_to_completion(
        DailyChange(Lake.scratch(spark)), data_dir
    ).table.read_or_empty()


_OPEN_AND_LAST = f"""
    id, last_updated::DATE AS day, first(current_price ORDER BY last_updated, {sql.ARRIVAL_ORDER_ASC}) AS open_price,
    first(current_price ORDER BY last_updated DESC, {sql.ARRIVAL_ORDER_ASC}) AS last_price, {sql.PRICE_CHANGE_COLUMNS}
"""
STREAM_DAILY_CHANGE_SQL = f"""
    SELECT {_OPEN_AND_LAST} FROM {sql.VALID_TICKS} GROUP BY id, day QUALIFY day = max(day) OVER (PARTITION BY id)
"""


def stream_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's finalized daily aggregates."""
    return (
        _run_in_arrival_order(DailyClose(Lake.scratch(spark)), data_dir)
        .closed_days.read_or_empty()
        .drop("batch_id")
    )


STREAM_DAILY_CLOSE_SQL = f"""
    SELECT * EXCLUDE (delta_abs) FROM (
        SELECT {_OPEN_AND_LAST}, count(*) AS ticks
        FROM {sql.VALID_TICKS} WHERE kafka_timestamp < last_updated::DATE + INTERVAL 26 HOURS GROUP BY id, day
    )
    WHERE day + INTERVAL 26 HOURS < (SELECT timezone('UTC', max("timestamp")) FROM topic_messages)
"""


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each price move of at least 2% since the asset's previous alert."""
    return (
        _run_in_arrival_order(PriceAlerts(Lake.scratch(spark)), data_dir)
        .alerts.read_or_empty()
        .drop("batch_id")
    )


STREAM_PRICE_ALERTS_SQL = f"""
    WITH RECURSIVE counted AS MATERIALIZED (
        SELECT id, last_updated, current_price, row_number() OVER (PARTITION BY id ORDER BY last_updated) AS place
        FROM (
            FROM {sql.VALID_TICKS} WHERE current_price > 0
            WINDOW earlier AS (PARTITION BY id ORDER BY {sql.ARRIVAL_ORDER_ASC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            QUALIFY coalesce(last_updated > max(last_updated) OVER earlier, true)
        )
    ), walk AS (
        SELECT *, current_price AS base_price, NULL::VARCHAR AS direction FROM counted WHERE place = 1
        UNION ALL
        SELECT c.*, if(w.direction IS NULL, w.base_price, w.current_price) AS base,
               CASE WHEN c.current_price >= base * 1.02 THEN 'up' WHEN c.current_price <= base * 0.98 THEN 'down' END
        FROM walk w JOIN counted c ON c.id = w.id AND c.place = w.place + 1
    )
    SELECT id, last_updated, current_price, base_price, (current_price - base_price) / base_price * 100 AS delta_pct,
           direction
    FROM walk WHERE direction IS NOT NULL
"""


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's latest price."""
    return _run_to_completion(
        LatestPrices(Lake.scratch(spark)), data_dir
    ).table.read_or_empty()


STREAM_LATEST_PRICE_SQL = f"""
    SELECT id, name, symbol, current_price, last_updated, kafka_timestamp
    FROM {sql.VALID_TICKS} WHERE current_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, {sql.ARRIVAL_ORDER_ASC}) = 1
"""


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic directly into silver and return the table."""
    silver = _run_to_completion(
        LiveSilver(Lake.scratch(spark)), data_dir
    ).table.read_or_empty()
    return silver.drop("processed_to_silver", "kafka_timestamp", "partition", "offset")


STREAM_SILVER_SQL = f"""
    SELECT id, name, symbol, current_price, last_updated, {sql.DATE_TIME_COLUMNS} FROM {sql.distinct_ticks(sql.DECODED_TICKS)}
"""


def stream_hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly means per name over deduplicated ticks, assigning late ticks to their event-time hour."""
    return (
        _run_to_completion(LiveHourlyMeans(Lake.scratch(spark)), data_dir)
        .table.read_or_empty()
        .drop("priced_ticks", "day")
    )


STREAM_HOURLY_MEAN_SQL = f"""
    SELECT name, {sql.HOUR_LABEL} AS date_hour_ref, avg(current_price) AS avg_price, count(*) AS ticks
    FROM {sql.distinct_ticks(sql.DECODED_TICKS)} WHERE last_updated IS NOT NULL GROUP BY ALL
"""


def stream_forecast(
    spark: SparkSession, data_dir: str, name: str = LEAD_NAME
) -> DataFrame:
    """Fit and save a model on the asset's history, then return a next-hour forecast for each streamed hour."""
    lake = Lake.scratch(spark)
    job = LiveForecasts(lake, name)
    if fit_and_save_model(
        to_gold(Archive(spark, data_dir).silver()), name, lake.model_path
    ):
        _run_to_completion(job, data_dir)
    return job.table.read_or_empty()


def stream_sliding_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's price range over one-hour windows sliding every 15 minutes."""
    return (
        _run_to_completion(SlidingRanges(Lake.scratch(spark)), data_dir)
        .table.read_or_empty()
        .drop("day")
    )


STREAM_SLIDING_RANGE_SQL = f"""
    SELECT id, time_bucket(INTERVAL 15 MINUTES, last_updated) - to_minutes(back) AS window_start,
           min(current_price) AS low_price, max(current_price) AS high_price,
           (high_price - low_price) / low_price * 100 AS range_pct
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM {sql.VALID_TICKS} WHERE current_price > 0) GROUP BY id, window_start
"""


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's feed sessions, split on inactivity gaps longer than one hour."""
    return _run_to_completion(FeedSessions(Lake.scratch(spark)), data_dir).read()


STREAM_FEED_SESSIONS_SQL = f"""
    WITH marked AS (
        SELECT *,
               last_updated > lag(last_updated) OVER (PARTITION BY id ORDER BY last_updated) + INTERVAL 1 HOUR AS starts
        FROM {sql.VALID_TICKS}
    )
    SELECT id, min(last_updated) AS first_tick, max(last_updated) AS last_tick, count(*) AS ticks
    FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY id ORDER BY last_updated) AS stretch FROM marked)
    GROUP BY id, stretch
"""


def _run_to_completion[Job: StreamJob](job: Job, data_dir: str) -> Job:
    job.run(Archive(job.lake.spark, data_dir).message_stream(), AVAILABLE_NOW)
    return job


def _run_in_arrival_order[Job: StreamJob](job: Job, data_dir: str) -> Job:
    """Replay the topic by timestamp, since archived rows are unordered, restarting the job after each batch."""
    spark = job.lake.spark
    for topic in replay_in_arrival_order(
        spark, Archive(spark, data_dir).topic(), job.lake.path("topic")
    ):
        job.run(topic.stream(spark), AVAILABLE_NOW)
    return job


def _run_live_monitor(spark: SparkSession, data_dir: str) -> LiveMonitor:
    return _run_to_completion(
        LiveMonitor(Lake.scratch(spark), Archive(spark, data_dir).watch_list()),
        data_dir,
    )
