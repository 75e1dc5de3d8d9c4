"""Ingestion audits: poll outcomes, message validity and exactly-once landing."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    exists,
    inline,
    isnull,
    length,
    lit,
    max_by,
    size,
    when,
)

from tickloom.functions.expressions import bind, evaluate_once, alias_columns
from tickloom.functions.payloads import (
    extract_field_signatures,
    field_types,
    is_json,
    parse_snapshot,
    decode_utf8,
)
from tickloom.functions.times import epoch_hour, hour_label
from tickloom.operators.snapshots import HTTP_OK, is_publishable
from tickloom.schemas import MESSAGE_KEY, STRING, TICK_SCHEMA, build_schema
from tickloom.sources.raw import parse_lines, parse_raw_rows
from tickloom.sources.scratch import materialize

_ID_ONLY_SCHEMA = build_schema(id=STRING)


def count_poll_outcomes_by_hour(responses: DataFrame) -> DataFrame:
    """Count each hour's polls by outcome, along with the quotes returned by successful polls."""
    status = col("status_code")
    is_published = is_publishable()
    return responses.groupBy(
        hour_label(epoch_hour("polled_at")).alias("date_hour_ref")
    ).agg(
        count("*").alias("polls"),
        count_if(is_published).alias("published"),
        count_if(status != HTTP_OK).alias("refused"),
        count_if(status.isNull()).alias("timed_out"),
        F.sum(when(is_published, size("quotes")).otherwise(0)).alias("quotes"),
    )


def find_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return messages that would be partly or fully dropped before bronze, with the first matching reason."""
    value_bytes = coalesce(length("value"), lit(0))
    text = decode_utf8("value")
    reason = bind(
        parse_snapshot(text, _ID_ONLY_SCHEMA),
        lambda ticks: when(value_bytes == 0, "no_value")
        .when(ticks.isNull(), when(is_json(text), "wrong_shape").otherwise("malformed"))
        .when(size(ticks) == 0, "empty")
        .when(exists(ticks, lambda tick: tick["id"].isNull()), "missing_id"),
    )
    return messages.select(
        *MESSAGE_KEY,
        col("timestamp").alias("kafka_timestamp"),
        evaluate_once(reason).alias("reason"),
        value_bytes.cast("long").alias("value_bytes"),
        "value",
    ).filter(col("reason").isNotNull())


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Profile the top-level fields of snapshot objects: JSON types, occurrence counts, and first and last seen times.

    Most objects share a few field signatures, so they are aggregated by signature before being exploded into fields.
    """

    def aggregate_occurrences(grouped: GroupedData) -> DataFrame:
        return grouped.agg(
            F.sum("occurrences").alias("occurrences"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )

    signatures = messages.select(
        inline(extract_field_signatures(decode_utf8("value"))),
        lit(1).alias("occurrences"),
        col("timestamp").alias("first_seen"),
        col("timestamp").alias("last_seen"),
    )
    fields = aggregate_occurrences(signatures.groupBy("names", "initials")).select(
        "*", inline(field_types("names", "initials"))
    )
    is_declared = col("field_name").isin(TICK_SCHEMA.names)
    return aggregate_occurrences(fields.groupBy("field_name", "json_type")).withColumn(
        "declared", is_declared
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add a ``kind`` column that labels each raw line as blank, malformed, keyless or keyed (valid for bronze)."""
    kind = (
        when(col("record.id").isNotNull(), "keyed")
        .when(col("record").isNotNull(), "keyless")
        .when(col("line").rlike(r"(?U)\S"), "malformed")
        .otherwise("blank")
    )
    return parse_lines(lines, _ID_ONLY_SCHEMA).withColumn("kind", kind).drop("record")


def filter_committed(df: DataFrame, commits: DataFrame) -> DataFrame:
    """Keep rows from files committed by the landing job. ``commits`` must list each file only once."""
    return df.join(commits.select("file_name"), "file_name")


def audit_raw_files(lines: DataFrame, commits: DataFrame) -> DataFrame:
    """Report the commit state and data quality metrics of every file in ``lines`` or ``commits``."""
    kind = col("kind")
    kind_counts = {
        f"{name}_lines": count_if(kind == name)
        for name in ("blank", "malformed", "keyed")
    }
    file_stats = (
        classify_lines(lines)
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            *alias_columns(kind_counts),
            max_by(kind == "malformed", "line_no").alias("ends_broken"),
        )
    )
    state = (
        when(isnull("batch_id"), "orphan")
        .when(isnull("line_count"), "no_lines")
        .otherwise("committed")
    )
    return (
        file_stats.join(commits, "file_name", "full")
        .select(
            "file_name",
            state.alias("state"),
            "batch_id",
            "line_count",
            *kind_counts,
            "ends_broken",
        )
        .fillna(0, ["line_count", *kind_counts])
        .fillna(False, ["ends_broken"])
    )


def find_landing_mismatches(
    messages: DataFrame, lines: DataFrame, commits: DataFrame
) -> DataFrame:
    """Return messages whose committed line count differs from their tick count.

    Only messages within their partition's landed offset range are expected to have landed, so only those are decoded.
    """
    committed_rows = filter_committed(
        parse_raw_rows(lines, MESSAGE_KEY, keep=["file_name"]).dropna(), commits
    )
    landed_counts = materialize(
        committed_rows.groupBy(*MESSAGE_KEY).agg(count("*").alias("landed_rows"))
    )
    offset_ranges = landed_counts.groupBy("topic", "partition").agg(
        F.min("offset").alias("first"), F.max("offset").alias("last")
    )
    tick_count = coalesce(
        array_size(parse_snapshot(decode_utf8("value"), _ID_ONLY_SCHEMA)), lit(0)
    )
    expected = col("expected_rows")
    actual = col("landed_rows")
    # Materialize the offset ranges (one row per partition) so Spark knows they are small and avoids shuffling messages.
    return (
        messages.join(materialize(offset_ranges), ["topic", "partition"])
        .filter(col("offset").between(col("first"), col("last")))
        .select(*MESSAGE_KEY, tick_count.cast("long").alias("expected_rows"))
        .join(landed_counts, list(MESSAGE_KEY), "left")
        .fillna(0, ["landed_rows"])
        .filter(expected != actual)
        .withColumn(
            "problem",
            when(actual == 0, "lost")
            .when(actual < expected, "short")
            .otherwise("excess"),
        )
    )
