"""Queries that land the topic in the raw folder, simulate landing failures and audit the output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tickloom.operators.audits import audit_raw_files, find_landing_mismatches
from tickloom.operators.backlog import compute_hourly_backlog
from tickloom.operators.layers import with_parsed_timestamp
from tickloom.operators.offsets import find_offset_gaps
from tickloom.plans.compaction import compact
from tickloom.plans.lake import Lake
from tickloom.plans.repair import repair_landing
from tickloom.queries import sql_parts as sql
from tickloom.schemas import ENVELOPE_SCHEMA, MESSAGE_KEY, TICK_SCHEMA
from tickloom.sources.archive import Archive
from tickloom.sources.raw import parse_raw_rows
from tickloom.sources.replay import split_into_batches
from tickloom.streaming.landing import run_landing, land_and_rebuild
from tickloom.streaming.progress import read_events, summarise_events
from tickloom.streaming.running import AVAILABLE_NOW, ONE_BATCH


def stream_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands the whole topic as JSON lines, and returns the landed ticks."""
    lake = Lake.scratch(spark)
    run_landing(
        Archive(spark, data_dir).topic(),
        lake.raw,
        lake.checkpoint("landing"),
        AVAILABLE_NOW,
    )
    return _cast_to_topic_types(lake.raw.rows())


STREAM_LANDING_SQL = f"SELECT * EXCLUDE (position) FROM {sql.DECODED_TICKS}"


def stream_landing_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops the landing stream after its first batch and restarts it. Returns landed row counts per message."""
    lake = Lake.scratch(spark)
    topic = split_into_batches(spark, Archive(spark, data_dir).topic())
    run_landing(topic, lake.raw, lake.checkpoint("landing"), ONE_BATCH)
    run_landing(topic, lake.raw, lake.checkpoint("landing"), AVAILABLE_NOW)
    by_message = _read_landed_keys(lake).groupBy(*MESSAGE_KEY)
    return by_message.agg(
        count("*").alias("landed_rows"), count("id").alias("keyed_rows")
    )


STREAM_LANDING_RESTART_SQL = f"""
    SELECT topic, "partition", "offset", count(*) AS landed_rows, count(id) AS keyed_rows
    FROM {sql.DECODED_TICKS} GROUP BY ALL
"""


def stream_landing_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands one batch, then restarts without the checkpoint. Returns landed counts and offset ranges per partition."""
    lake = Lake.scratch(spark)
    topic = split_into_batches(spark, Archive(spark, data_dir).topic())
    run_landing(topic, lake.raw, lake.checkpoint("lost"), ONE_BATCH)
    run_landing(topic, lake.raw, lake.checkpoint("new"), AVAILABLE_NOW)
    by_partition = _read_landed_keys(lake).groupBy("topic", "partition")
    return by_partition.agg(
        count_distinct("offset").alias("messages"),
        count("*").alias("landed_rows"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )


STREAM_LANDING_RECOVERY_SQL = f"""
    SELECT topic, "partition", count(DISTINCT "offset") AS messages, count(*) AS landed_rows,
           min("offset") AS first_offset, max("offset") AS last_offset
    FROM {sql.DECODED_TICKS} GROUP BY ALL
"""


def landing_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands the topic while recording progress events. Returns the event totals and the number of lines landed."""
    lake = Lake.scratch(spark)
    run_landing(
        Archive(spark, data_dir).topic(),
        lake.raw,
        lake.checkpoint("landing"),
        AVAILABLE_NOW,
        lake.path("progress"),
    )
    totals = summarise_events(read_events(spark, lake.path("progress")))
    return totals.withColumn("landed_rows", lit(lake.raw.lines().count()).cast("long"))


def topic_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands the topic and rebuilds all three layers from it. Returns gold."""
    lake = Lake.scratch(spark)
    land_and_rebuild(Archive(spark, data_dir).topic(), lake)
    return lake.gold.read()


TOPIC_TO_GOLD_SQL = f"""
    SELECT name, current_price, {sql.HOUR_LABEL} AS date_hour_ref FROM {sql.distinct_ticks(sql.DECODED_TICKS)}
"""


def compact_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compacts the committed raw files into one partition per ingestion date, and returns per-day counts."""
    archive = Archive(spark, data_dir)
    lines = archive.raw_folder().lines_of(archive.landing_commits())
    return compact(lines, Lake.scratch(spark).path("compacted"))


COMPACT_LANDING_SQL = f"""
    SELECT ({sql.instant("ingested_at")})::DATE AS ingest_date, count(DISTINCT origin_file) AS source_files,
           count(*) AS row_count, count(id) AS keyed_rows, count(current_price) AS priced_rows
    FROM {sql.COMMITTED_RAW} GROUP BY ALL
"""


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifies each raw file as orphaned, missing or committed using the commit log, and counts its invalid lines."""
    archive = Archive(spark, data_dir)
    return audit_raw_files(archive.landed_lines(), archive.landing_commits())


LANDING_FILE_AUDIT_SQL = rf"""
    WITH lines AS (SELECT *, regexp_full_match(line, '\s*') AS blank FROM {sql.LINES})
    SELECT file_name,
           CASE WHEN batch_id IS NULL THEN 'orphan' WHEN count(line) = 0 THEN 'no_lines' ELSE 'committed' END AS state,
           batch_id, count(line) AS line_count, count(*) FILTER (blank) AS blank_lines,
           count(*) FILTER (NOT blank AND record IS NULL) AS malformed_lines, count(record ->> 'id') AS keyed_lines,
           coalesce(arg_max(NOT blank AND record IS NULL, line_no), false) AS ends_broken
    FROM lines FULL JOIN landing_commits USING (file_name) GROUP BY file_name, batch_id
"""


def landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the retained messages that the landing stream lost, partially wrote or duplicated."""
    archive = Archive(spark, data_dir)
    return find_landing_mismatches(
        archive.messages(), archive.landed_lines(), archive.landing_commits()
    )


LANDING_RECONCILIATION_SQL = f"""
    WITH landed AS (SELECT topic, "partition", "offset", count(*) AS lines FROM {sql.COMMITTED_RAW} GROUP BY ALL),
    due AS (SELECT topic, "partition", min("offset") AS low, max("offset") AS high FROM landed GROUP BY ALL)
    SELECT topic, m."partition", "offset", coalesce(len(elements), 0) AS expected_rows,
           coalesce(lines, 0) AS landed_rows,
           CASE WHEN landed_rows = 0 THEN 'lost' WHEN landed_rows < expected_rows THEN 'short' ELSE 'excess'
           END AS problem
    FROM {sql.MESSAGES} m JOIN due USING (topic, "partition") LEFT JOIN landed USING (topic, "partition", "offset")
    WHERE "offset" BETWEEN low AND high AND expected_rows <> landed_rows
"""


def landing_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfills ticks missing from the committed raw files using the retained messages, and returns the added ticks."""
    archive = Archive(spark, data_dir)
    return _cast_to_topic_types(
        repair_landing(
            archive.messages(), archive.raw_folder().restore(archive.landing_commits())
        )
    )


LANDING_REPAIR_SQL = f"""
    WITH landed AS (SELECT * EXCLUDE (kafka_timestamp, ingested_at, origin_file) FROM {sql.COMMITTED_RAW}),
    due AS (SELECT topic, "partition", min("offset") AS low, max("offset") AS high FROM landed GROUP BY ALL),
    missing AS (SELECT * EXCLUDE (position, kafka_timestamp) FROM {sql.DECODED_TICKS} EXCEPT ALL FROM landed)
    SELECT topic, m."partition", "offset", timezone('UTC', "timestamp") AS kafka_timestamp,
           id, symbol, name, current_price, last_updated
    FROM missing JOIN due USING (topic, "partition") JOIN topic_messages m USING (topic, "partition", "offset")
    WHERE "offset" BETWEEN low AND high
"""


def landing_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns each partition's hourly backlog of messages waiting to be landed."""
    return compute_hourly_backlog(Archive(spark, data_dir).bronze())


LANDING_BACKLOG_SQL = f"""
    WITH timed AS (
        SELECT topic, "partition", "offset",
               {sql.instant("kafka_timestamp")} AS sent, {sql.instant("ingested_at")} AS got
        FROM bronze_ticks
    ), waits AS (
        SELECT topic, "partition", min(sent) AS since, greatest(min(sent), min(got)) AS until
        FROM timed WHERE COLUMNS(*) IS NOT NULL GROUP BY topic, "partition", "offset"
    ), instants AS (
        SELECT DISTINCT topic, "partition", unnest([since, date_trunc('hour', since), date_trunc('hour', until)]) AS t
        FROM waits
    ), peaks AS (
        SELECT topic, "partition", date_trunc('hour', t) AS hour, max(waiting) AS peak
        FROM (
            SELECT topic, "partition", t, count(*) FILTER (since <= t AND until > t) AS waiting
            FROM instants JOIN waits USING (topic, "partition") GROUP BY ALL
        )
        GROUP BY ALL
    )
    SELECT topic, "partition", strftime(hour, '%Y-%m-%d %H') AS date_hour_ref,
           count(*) FILTER (date_trunc('hour', since) = hour) AS produced,
           count(*) FILTER (date_trunc('hour', until) = hour) AS landed, peak AS peak_backlog,
           count(*) FILTER (date_trunc('hour', since) <= hour AND date_trunc('hour', until) > hour) AS end_backlog
    FROM peaks JOIN waits USING (topic, "partition") GROUP BY ALL
"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the offset ranges that have no rows in bronze."""
    return find_offset_gaps(Archive(spark, data_dir).bronze())


OFFSET_GAPS_SQL = """
    SELECT topic, "partition", lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") + 1 AS gap_start,
           "offset" - 1 AS gap_end, gap_end - gap_start + 1 AS missing_offsets
    FROM bronze_ticks WHERE topic IS NOT NULL AND "partition" IS NOT NULL AND "offset" IS NOT NULL
    QUALIFY missing_offsets > 0
"""


def _read_landed_keys(lake: Lake) -> DataFrame:
    """Reads the message key and id of each committed raw row, casting ``partition`` to match the topic schema."""
    return parse_raw_rows(lake.raw.lines(), [*MESSAGE_KEY, "id"]).withColumn(
        "partition", col("partition").cast("int")
    )


def _cast_to_topic_types(raw: DataFrame) -> DataFrame:
    """Selects the envelope and tick columns from raw rows, casting the envelope to match the topic schema."""
    typed = with_parsed_timestamp(raw, "kafka_timestamp").withColumn(
        "partition", col("partition").cast("int")
    )
    return typed.select(*ENVELOPE_SCHEMA.names, *TICK_SCHEMA.names)
