"""Sessionisation and gap detection for each asset's feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lag, lit, unix_micros

from tickloom.functions.expressions import floor_div
from tickloom.functions.times import HOUR, epoch_hour, seconds_between
from tickloom.operators.selection import filter_timestamped


def build_tick_spans(ticks: DataFrame, gap_threshold: int = HOUR) -> DataFrame:
    """Aggregate ticks into spans within a clock hour, too short to contain a gap of ``gap_threshold`` microseconds."""
    event_time = col("last_updated")
    return (
        filter_timestamped(ticks)
        .groupBy(
            "id",
            epoch_hour(event_time).alias("hour"),
            floor_div(unix_micros(event_time), gap_threshold).alias("slot"),
        )
        .agg(
            F.min(event_time).alias("first_tick"),
            F.max(event_time).alias("last_tick"),
            count("*").alias("ticks"),
        )
        .drop("slot")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str] = ("id",), gap_threshold: int = HOUR
) -> DataFrame:
    """Merge each key's spans into sessions where they overlap or are at most ``gap_threshold`` apart."""
    span_window = Window.partitionBy(*keys).orderBy("first_tick", "last_tick")
    max_previous_end = F.max("last_tick").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_silence",
            unix_micros("first_tick") - unix_micros(max_previous_end) > gap_threshold,
        )
        .withColumn("session", count_if("after_silence").over(span_window))
        .groupBy(*keys, "session")
        .agg(
            F.min("first_tick").alias("first_tick"),
            F.max("last_tick").alias("last_tick"),
            F.sum("ticks").alias("ticks"),
        )
        .drop("session")
    )


def find_tick_gaps(ticks: DataFrame, gap_threshold: int = HOUR) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` between an asset's consecutive ticks and count the missing hours."""
    previous_end = lag("last_tick").over(Window.partitionBy("id").orderBy("first_tick"))
    return (
        build_tick_spans(ticks, gap_threshold)
        .select(
            "id", previous_end.alias("gap_start"), col("first_tick").alias("gap_end")
        )
        .filter(unix_micros("gap_end") - unix_micros("gap_start") > gap_threshold)
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .withColumn(
            "missing_hours",
            greatest(epoch_hour("gap_end") - epoch_hour("gap_start") - 1, lit(0)),
        )
    )
