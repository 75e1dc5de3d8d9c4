"""Compaction of the small files written by the landing stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tickloom.functions.times import parse_iso_timestamp, utc_date
from tickloom.plans.rebuild import RowCountError
from tickloom.schemas import DATE, RAW_SCHEMA, build_schema
from tickloom.sources.raw import parse_raw_rows
from tickloom.sources.scratch import cached_on_disk, materialize

# About half a gigabyte of JSON lines.
ROWS_PER_FILE = 2_000_000


def compact(
    lines: DataFrame, target_path: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Copies the raw lines that are JSON objects to ``target_path`` as JSON lines, partitioned by ingestion date.

    Overwrites ``target_path`` and leaves the raw files unchanged. Returns per-day counts, or raises
    :class:`RowCountError` if the number of rows written for any day differs from the number read.
    """
    rows = parse_raw_rows(lines, keep=["file_name"]).withColumn(
        "ingest_date", utc_date(parse_iso_timestamp("ingested_at"))
    )
    # Small files are expensive to open and parse, so cache the rows to share one scan between the write and the counts.
    with cached_on_disk(rows) as cached_rows:
        writer = (
            cached_rows.drop("file_name")
            .hint("rebalance", "ingest_date")
            .write.partitionBy("ingest_date")
        )
        writer.options(
            maxRecordsPerFile=rows_per_file, partitionOverwriteMode="static"
        ).json(target_path, mode="overwrite")
        daily_counts = materialize(
            _figures(
                cached_rows,
                lines.sparkSession.read.json(
                    target_path, build_schema(RAW_SCHEMA, ingest_date=DATE)
                ),
            )
        )
    mismatch = daily_counts.filter(
        ~col("rows_read").eqNullSafe(col("row_count"))
    ).first()
    if mismatch:
        raise RowCountError(
            f"read {mismatch.rows_read} rows for {mismatch.ingest_date}, but wrote {mismatch.row_count}"
        )
    return daily_counts.drop("rows_read")


def _figures(read: DataFrame, written: DataFrame) -> DataFrame:
    """Returns source and target counts per ingestion date. A side's counts are null if it has no rows for the date."""
    source_counts = read.groupBy("ingest_date").agg(
        count_distinct("file_name").alias("source_files"), count("*").alias("rows_read")
    )
    target_counts = written.groupBy("ingest_date").agg(
        count("*").alias("row_count"),
        count("id").alias("keyed_rows"),
        count("current_price").alias("priced_rows"),
    )
    combined = source_counts.unionByName(target_counts, allowMissingColumns=True)
    return combined.groupBy("ingest_date").agg(
        *[F.sum(name).alias(name) for name in combined.columns[1:]]
    )
