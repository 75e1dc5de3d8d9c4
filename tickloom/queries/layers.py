"""Queries for full rebuilds, incremental loads and inspection of the bronze, silver and gold layers."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, substring_index, when

from tickloom.operators.layers import (
    INSERTED,
    KEPT,
    UPDATED,
    join_on_tick_key,
    preview_gold,
    to_gold,
)
from tickloom.plans import adhoc, incremental, rebuild
from tickloom.plans.lake import Lake
from tickloom.plans.update import update_lake
from tickloom.queries import sql_parts as sql
from tickloom.schemas import RAW_SCHEMA, TICK_KEY
from tickloom.sources.archive import Archive
from tickloom.sources.replay import replay_in_arrival_order
from tickloom.sources.scratch import materialize
from tickloom.streaming.landing import run_landing
from tickloom.streaming.running import AVAILABLE_NOW


def raw_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return bronze from all raw ``.json`` files, including uncommitted ones."""
    bronze = Lake.scratch(spark).bronze
    rebuild.rebuild_bronze(
        Archive(spark, data_dir).raw_folder("*.json").restore().rows(), bronze
    )
    return _with_file_basename(bronze.read())


RAW_TO_BRONZE_SQL = (
    f"SELECT * FROM {sql.RAW} WHERE id IS NOT NULL AND ends_with(origin_file, '.json')"
)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return silver, with one typed row per asset and timestamp."""
    silver = Lake.scratch(spark).silver
    rebuild.rebuild_silver(Archive(spark, data_dir).bronze(), silver)
    return silver.read().drop("processed_to_silver")


BRONZE_TO_SILVER_SQL = f"""
    SELECT id, name, symbol, current_price, last_updated, {sql.DATE_TIME_COLUMNS} FROM {sql.distinct_ticks("bronze_ticks")}
"""


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return gold, with each tick's name, price and hour."""
    gold = Lake.scratch(spark).gold
    rebuild.rebuild_gold(Archive(spark, data_dir).silver(), gold)
    return gold.read()


SILVER_TO_GOLD_SQL = (
    f"SELECT name, current_price, {sql.HOUR_LABEL} AS date_hour_ref FROM {sql.SILVER}"
)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all layers from the raw ``.json`` files and reconcile their row counts, failing on a mismatch."""
    lines = (
        Archive(spark, data_dir)
        .landed_lines()
        .filter(col("file_name").endswith(".json"))
    )
    return rebuild.rebuild_with_audit(
        Lake.scratch(spark), lines.withColumnRenamed("file_name", "origin_file")
    )


LAYER_ROW_COUNTS_SQL = rf"""
    WITH silver AS (SELECT count(*) FROM {sql.distinct_ticks(f"({RAW_TO_BRONZE_SQL})")})
    SELECT count(*) AS raw_lines, count(*) FILTER (regexp_full_match(line, '\s*')) AS blank_lines,
           raw_lines - blank_lines - count(record) AS malformed_lines,
           count(record) - count(record ->> 'id') AS keyless_rows, count(record ->> 'id') AS bronze_rows,
           bronze_rows - (FROM silver) AS repeated_rows, (FROM silver) AS silver_rows, (FROM silver) AS gold_rows
    FROM {sql.LINES} WHERE ends_with(file_name, '.json')
"""


def bronze_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append committed raw files not yet loaded into bronze and return the new rows."""
    archive = Archive(spark, data_dir)
    bronze = Lake.scratch(spark).bronze
    now = datetime.now(UTC)
    bronze.overwrite(archive.bronze())
    incremental.load_new_files(
        archive.raw_folder(), bronze, archive.landing_commits(), now
    )
    return _with_file_basename(bronze.read().filter(col("processed_to_bronze") == now))


BRONZE_INCREMENTAL_LOAD_SQL = f"""
    SELECT * FROM {sql.COMMITTED_RAW}
    WHERE id IS NOT NULL AND origin_file NOT IN (SELECT string_split(b.origin_file, '/')[-1] FROM bronze_ticks b)
"""


def silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge bronze into the existing silver table and return it with each row's merge action."""
    archive = Archive(spark, data_dir)
    silver = Lake.scratch(spark).silver
    now = datetime.now(UTC)
    silver.overwrite(archive.silver())
    changes = incremental.merge_into_silver(archive.bronze(), silver, now)
    updates = materialize(
        changes.filter(col("action") == UPDATED).select(*TICK_KEY, "action")
    )
    action = coalesce(
        "action", when(col("processed_to_silver") == now, INSERTED).otherwise(KEPT)
    )
    return (
        join_on_tick_key(silver.read(), updates, "left")
        .withColumn("action", action)
        .drop("processed_to_silver")
    )


SILVER_MERGE_SQL = f"""
    SELECT id, name, symbol, current_price, last_updated, {sql.DATE_TIME_COLUMNS}, action
    FROM (
        SELECT coalesce(s.id, b.id) AS id, coalesce(s.last_updated, b.last_updated) AS last_updated,
               if(s.id IS NULL, b.name, s.name) AS name, if(s.id IS NULL, b.symbol, s.symbol) AS symbol,
               coalesce(s.current_price, b.current_price) AS current_price,
               CASE WHEN s.id IS NULL THEN 'inserted'
                    WHEN s.current_price IS NULL AND b.current_price IS NOT NULL THEN 'updated'
                    ELSE 'kept' END AS action
        FROM {sql.SILVER} s FULL JOIN {sql.distinct_ticks("bronze_ticks")} b
          ON s.id = b.id AND s.last_updated IS NOT DISTINCT FROM b.last_updated
    )
"""

_UNSEEN_TICKS = f"""(
    SELECT * FROM {sql.distinct_ticks("bronze_ticks")} b
    ANTI JOIN {sql.SILVER} s ON s.id = b.id AND s.last_updated IS NOT DISTINCT FROM b.last_updated
)"""


def gold_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from silver, append the bronze ticks missing from silver, and return the full table."""
    archive = Archive(spark, data_dir)
    gold = Lake.scratch(spark).gold
    gold.overwrite(to_gold(archive.silver()))
    incremental.append_to_gold(archive.bronze(), archive.silver(), gold)
    return gold.read()


GOLD_APPEND_SQL = f"{SILVER_TO_GOLD_SQL} UNION ALL SELECT name, current_price, {sql.HOUR_LABEL} FROM {_UNSEEN_TICKS}"


def hourly_mean_late_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly means from silver, then upsert and return the hours that have new bronze ticks."""
    archive = Archive(spark, data_dir)
    hourly_means = Lake.scratch(spark).hourly_means
    incremental.rebuild_hourly_means(archive.silver(), hourly_means)
    return incremental.refresh_hourly_means(
        archive.bronze(), archive.silver(), hourly_means
    ).drop("ticks", "priced_ticks")


HOURLY_MEAN_LATE_REFRESH_SQL = f"""
    SELECT name, {sql.HOUR_LABEL} AS date_hour_ref, count(*) FILTER (NOT is_new) AS old_ticks,
           avg(current_price) FILTER (NOT is_new) AS old_avg_price, count(*) FILTER (is_new) AS new_ticks,
           avg(current_price) AS avg_price
    FROM (
        SELECT name, last_updated, current_price, false AS is_new FROM {sql.SILVER}
        UNION ALL SELECT name, last_updated, current_price, true FROM {_UNSEEN_TICKS}
    )
    WHERE name IS NOT NULL AND last_updated IS NOT NULL AND current_price IS NOT NULL
    GROUP BY name, date_hour_ref HAVING new_ticks > 0
"""


def lake_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in arrival order and return the resulting hourly means.

    The replay uses at least two batches. Each is landed and followed by a lake update.
    """
    lake = Lake.scratch(spark)
    for topic in replay_in_arrival_order(
        spark, Archive(spark, data_dir).topic(), lake.path("topic")
    ):
        run_landing(topic, lake.raw, lake.checkpoint("landing"), AVAILABLE_NOW)
        update_lake(lake)
    return lake.hourly_means.read_or_empty().select(
        "name", "date_hour_ref", "avg_price", "ticks"
    )


# Counts only: the means depend on batch boundaries, because a null price is backfilled only from a later batch.
HOURLY_TICK_COUNTS_SQL = f"""
    SELECT name, {sql.HOUR_LABEL} AS date_hour_ref, count(*) AS ticks
    FROM {sql.distinct_ticks(sql.DECODED_TICKS)} GROUP BY ALL
"""


def latest_ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recently ingested rows by running SQL against a bronze view."""
    return adhoc.run_sql(
        spark, adhoc.LATEST_INGESTED, bronze=Archive(spark, data_dir).bronze()
    )


LATEST_INGESTED_SQL = """
    SELECT row_number() OVER (
               ORDER BY ingested_at DESC, "partition", "offset", id, last_updated, topic, kafka_timestamp,
                        current_price, name, symbol, origin_file
           )::INT AS row_rank, * EXCLUDE (processed_to_bronze)
    FROM bronze_ticks QUALIFY row_rank <= 5
"""


def adhoc_layer_sql(
    spark: SparkSession, data_dir: str, text: str = adhoc.LAYER_COVERAGE_SQL
) -> DataFrame:
    """Run SQL against the bronze, silver and gold views. The default query reports layer coverage per asset."""
    archive = Archive(spark, data_dir)
    return adhoc.run_sql(
        spark,
        text,
        bronze=archive.bronze(),
        silver=archive.silver(),
        gold=to_gold(archive.silver()),
    )


ADHOC_LAYER_SQL_SQL = f"""
    SELECT id, count(*) FILTER (in_bronze) AS bronze_rows, max(ingested_at) AS last_ingested_at,
           count(*) FILTER (NOT in_bronze) AS silver_rows,
           min(last_updated) AS first_tick, max(last_updated) AS last_tick
    FROM (
        SELECT id, ingested_at, true AS in_bronze FROM bronze_ticks
        UNION ALL BY NAME SELECT id, last_updated, false AS in_bronze FROM {sql.SILVER}
    )
    GROUP BY id
"""


def gold_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest gold rows as a preview."""
    return preview_gold(to_gold(Archive(spark, data_dir).silver()))


GOLD_NEWEST_SQL = f"""
    SELECT row_number() OVER (ORDER BY date_hour_ref DESC, name, current_price)::INT AS row_rank, *
    FROM ({SILVER_TO_GOLD_SQL}) QUALIFY row_rank <= 10
"""


def _with_file_basename(bronze: DataFrame) -> DataFrame:
    return bronze.select(
        *RAW_SCHEMA.names, substring_index("origin_file", "/", -1).alias("origin_file")
    )
