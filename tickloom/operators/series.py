"""Skew-resistant window computations over ordered series of any length.

A window partitioned by asset sends all of an asset's ticks to one task, and one asset may have a third of all ticks.
This module splits a series that is too long for one task into *segments*. As in Spark's range partitioning, the
boundaries are sample quantiles, so segments are evenly sized even for bursty data. A short series is one segment.

Windows run within a segment. Cross-segment state is computed from one summary row per segment and joined back on the
window's partition keys, so the rows are shuffled once. The sample affects only how the work is distributed: results
are the same for any boundaries.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    when,
)

from tickloom.functions.expressions import ColumnOrName, alias_columns
from tickloom.session import get_shuffle_partitions

SEGMENT_COLUMN = "segment"

# Segments are hash-partitioned, so many segments per task are needed to balance the load.
_SEGMENTS_PER_TASK = 32
_MAX_SEGMENTS = 20_000
_SAMPLES_PER_SEGMENT = 50


class SegmentedSeries:
    """One series per value of ``keys`` in ``rows``, ordered by the timestamp or integer column ``position``.

    Keys and positions must not be null. The input is counted and sampled eagerly, so it should be a scan of stored
    data rather than the result of a shuffle. :attr:`rows` holds the input with :data:`SEGMENT_COLUMN` added, and
    :attr:`cut_rows` holds only the rows of series that were split. Without keys, all rows form one series.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str] = ("id",),
        position: str = "last_updated",
    ):
        self.position = col(position)
        self.segment_key = [SEGMENT_COLUMN, *keys]

        # Windows over a segment's rows, a series' segment summaries, and the summaries preceding the current one.
        self.within = Window.partitionBy(self.segment_key).orderBy(position)
        self.across = Window.partitionBy(*keys).orderBy(SEGMENT_COLUMN)
        self.earlier = self.across.rowsBetween(Window.unboundedPreceding, -1)

        bucketing_cols = {
            "series": F.hash(*keys, lit(0)),
            "place": self.position.cast("double"),
        }
        long_series, self.cuts = _plan_segment_boundaries(rows, bucketing_cols)
        bucketizer = Bucketizer(
            splits=[-np.inf, *self.cuts, np.inf], inputCol="place", outputCol="part"
        )
        bucketed = bucketizer.transform(rows.withColumns(bucketing_cols))
        is_split = col("series").isin(long_series)

        # The series hash in the high bits gives the segment id high cardinality, which Spark sorts fastest.
        segment_id = col("series").cast("long") * 2**32 + coalesce(
            when(is_split, col("part").cast("int")), lit(0)
        )
        self.rows = bucketed.select(*rows.columns, segment_id.alias(SEGMENT_COLUMN))
        self.cut_rows = bucketed.filter(is_split).select(
            *rows.columns, segment_id.alias(SEGMENT_COLUMN)
        )

    def with_context(
        self, segment_aggs: Mapping[str, Column], context_cols: Mapping[str, Column]
    ) -> DataFrame:
        """Add ``context_cols``, which are window expressions over ``segment_aggs`` and are null for unsplit series."""
        summaries = self.cut_rows.groupBy(self.segment_key).agg(
            *alias_columns(segment_aggs)
        )
        return self.rows.join(
            summaries.select(*self.segment_key, *alias_columns(context_cols)),
            self.segment_key,
            "left",
        )

    def with_number(self, output_col: str) -> DataFrame:
        """Add a 1-based row number within each series."""
        df = self.with_context(
            {"size": count("*")}, {output_col: F.sum("size").over(self.earlier)}
        )
        return df.withColumn(
            output_col, coalesce(output_col, lit(0)) + row_number().over(self.within)
        )

    def with_neighbours(
        self, value: ColumnOrName, lag_col: str, lead_col: str | None = None
    ) -> DataFrame:
        """Add the lag and, optionally, the lead of a non-null ``value``. Positions must be unique within a series."""
        segment_aggs = {"last": max_by(value, self.position)}
        context_cols = {lag_col: lag("last").over(self.across)}
        in_segment_cols = {lag_col: lag(value).over(self.within)}
        if lead_col:
            segment_aggs["first"] = min_by(value, self.position)
            context_cols[lead_col] = lead("first").over(self.across)
            in_segment_cols[lead_col] = lead(value).over(self.within)
        df = self.with_context(segment_aggs, context_cols)
        return df.withColumns(
            {name: coalesce(expr, name) for name, expr in in_segment_cols.items()}
        )

    def with_running_max(
        self, value: Column, output_col: str, strictly_before: bool = False
    ) -> DataFrame:
        """Add the running max of ``value`` up to the row's position or, for integer positions, strictly before it."""
        df = self.with_context(
            {"greatest": F.max(value)},
            {output_col: F.max("greatest").over(self.earlier)},
        )
        running_window = self.within.rangeBetween(
            Window.unboundedPreceding, -1 if strictly_before else Window.currentRow
        )
        return df.withColumn(
            output_col, greatest(col(output_col), F.max(value).over(running_window))
        )

    def fill_forward(self, columns: Sequence[str]) -> DataFrame:
        """Fill nulls with the latest value at or before the row's position. A position may have at most one value."""
        segment_aggs = {
            name: max_by(name, when(col(name).isNotNull(), self.position))
            for name in columns
        }
        context_cols = {
            f"carried_{name}": last(name, ignorenulls=True).over(self.earlier)
            for name in columns
        }
        filled_cols = {
            name: coalesce(
                last(name, ignorenulls=True).over(self.within), f"carried_{name}"
            )
            for name in columns
        }
        return (
            self.with_context(segment_aggs, context_cols)
            .withColumns(filled_cols)
            .drop(*context_cols)
        )


def _plan_segment_boundaries(
    rows: DataFrame, bucketing_cols: Mapping[str, Column]
) -> tuple[list[int], list[float]]:
    """Return the hashes of series longer than one segment, and at least one boundary at which to split them.

    The sample has a fixed number of rows per segment, which caps it at about a million pairs of numbers.
    """
    spark = rows.sparkSession
    num_segments = min(
        get_shuffle_partitions(spark) * _SEGMENTS_PER_TASK, _MAX_SEGMENTS
    )
    segment_size = max(
        rows.count() // num_segments,
        int(spark.conf.get("spark.tickloom.series.minSegmentRows", "20000")),
    )
    samples_per_segment = min(segment_size, _SAMPLES_PER_SEGMENT)

    sample = (
        rows.sample(samples_per_segment / segment_size, seed=0)
        .select(alias_columns(bucketing_cols))
        .toArrow()
    )
    series_hashes = sample["series"].to_numpy()
    positions = sample["place"].to_numpy()
    unique_hashes, counts = np.unique(series_hashes, return_counts=True)
    long_series = unique_hashes[counts > samples_per_segment]
    boundaries = np.unique(
        np.sort(positions[np.isin(series_hashes, long_series)])[
            samples_per_segment::samples_per_segment
        ]
    )
    return long_series.tolist(), boundaries.tolist() or [0.0]
