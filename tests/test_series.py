"""Tests that segmented operators match a single pass over the full input."""

from datetime import timedelta
from itertools import accumulate, groupby, pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lag, last, lead, row_number

from tests.builders import at, silver
from tests.compare import collect_sorted_tuples
from tickloom.operators.identity import build_name_history
from tickloom.operators.offsets import find_offset_gaps
from tickloom.operators.series import SEGMENT_COLUMN, SegmentedSeries
from tickloom.operators.smoothing import smooth
from tickloom.sources.tables import create_local_dataframe


def unsegmented_window():
    return Window.partitionBy("key").orderBy("at")


@pytest.fixture(scope="module")
def rows(spark):
    rng = Random(3)
    values = [
        (key, position, rng.randrange(100), rng.choice([None] * 5 + [position]))
        for key, count in (("long", 200), ("short", 5), ("single", 1))
        for position in rng.sample(range(-300, 300), count)
    ]
    return create_local_dataframe(
        spark, values, "key string, at long, value long, sparse long"
    )


@pytest.fixture(
    autouse=True, params=[1, 70, 100_000], ids=["many cuts", "few cuts", "uncut"]
)
def segment_size(request, spark):
    config_key = "spark.tickloom.series.minSegmentRows"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, request.param)
    yield request.param
    spark.conf.set(config_key, original_value)


def assert_matches_unsegmented(segmented_df, expected_df):
    assert collect_sorted_tuples(
        segmented_df, *expected_df.columns
    ) == collect_sorted_tuples(expected_df)


def test_splits_only_series_longer_than_segment_size(rows, segment_size):
    segment_counts = dict(
        collect_sorted_tuples(
            SegmentedSeries(rows, ["key"], "at")
            .rows.groupBy("key")
            .agg(count_distinct(SEGMENT_COLUMN))
        )
    )
    row_counts = dict(collect_sorted_tuples(rows.groupBy("key").count()))
    assert {key for key in segment_counts if segment_counts[key] > 1} == {
        key for key in row_counts if row_counts[key] > segment_size
    }


def test_row_number(rows):
    assert_matches_unsegmented(
        SegmentedSeries(rows, ["key"], "at").with_number("n"),
        rows.withColumn("n", row_number().over(unsegmented_window())),
    )


def test_lag_and_lead(rows):
    expected_df = rows.withColumns(
        {
            "before": lag("value").over(unsegmented_window()),
            "after": lead("value").over(unsegmented_window()),
        }
    )
    assert_matches_unsegmented(
        SegmentedSeries(rows, ["key"], "at").with_neighbours(
            "value", "before", "after"
        ),
        expected_df,
    )


@pytest.mark.parametrize("strictly_before", [False, True])
def test_running_max_with_ties(rows, strictly_before):
    tied_df = rows.withColumn("at", col("at") % 50)
    window = unsegmented_window().rangeBetween(
        Window.unboundedPreceding, -1 if strictly_before else 0
    )
    expected_df = tied_df.withColumn("most", F.max("value").over(window))
    assert_matches_unsegmented(
        SegmentedSeries(tied_df, ["key"], "at").with_running_max(
            col("value"), "most", strictly_before
        ),
        expected_df,
    )


def test_forward_fill(rows):
    expected_df = rows.withColumn(
        "sparse", last("sparse", ignorenulls=True).over(unsegmented_window())
    )
    assert_matches_unsegmented(
        SegmentedSeries(rows, ["key"], "at").fill_forward(["sparse"]), expected_df
    )


@pytest.mark.parametrize("weight", [0.001, 0.1, 0.9])
def test_smoothing_matches_ema_with_bursts_and_long_zero_runs(spark, weight):
    rng = Random(5)
    intervals = [0.1] * 6_000 + [rng.choice([1, 60, 5_000]) for _ in range(3_000)]
    prices = [
        0.0 if 1_000 < i < 4_000 else rng.uniform(1, 1e6) for i in range(len(intervals))
    ]
    timestamps = [
        at("00:00") + timedelta(seconds=seconds) for seconds in accumulate(intervals)
    ]
    smoothed_df = smooth(
        silver(
            spark,
            *[("a", timestamp, price) for timestamp, price in zip(timestamps, prices)],
        ),
        weight,
    )
    expected = list(
        accumulate(prices, lambda ema, price: weight * price + (1 - weight) * ema)
    )
    actual = [
        value
        for _, value in collect_sorted_tuples(smoothed_df, "last_updated", "smoothed")
    ]
    assert actual == pytest.approx(expected, rel=1e-9, abs=1e-250)


def test_offset_gaps_across_bitmap_words_and_segments(spark):
    offsets = sorted(
        {
            -65,
            -1,
            0,
            63,
            64,
            127,
            *range(192, 400),
            2**40,
            *Random(7).sample(range(400, 900), 300),
        }
    )
    offsets_df = create_local_dataframe(
        spark,
        [("t", 0, offset) for offset in offsets * 2],
        "topic string, partition long, offset long",
    )
    expected = [
        ("t", 0, low + 1, high - 1, high - low - 1)
        for low, high in pairwise(offsets)
        if high - low > 1
    ]
    assert collect_sorted_tuples(find_offset_gaps(offsets_df)) == expected


def test_name_history_with_alternating_names(spark):
    rng = Random(9)
    names = [
        name
        for _ in range(60)
        for name in [rng.choice("XY")] * rng.choice([1, 1, 2, 40])
    ]
    ticks = [
        ("a", at("00:00") + timedelta(minutes=i), 1.0, name)
        for i, name in enumerate(names)
    ]
    runs = [list(run) for _, run in groupby(ticks, key=lambda tick: tick[3])]
    end_times = [run[0][1] for run in runs[1:]] + [None]
    assert collect_sorted_tuples(
        build_name_history(silver(spark, *ticks)),
        "version",
        "name",
        "valid_from",
        "valid_to",
        "ticks",
    ) == [
        (version, run[0][3], run[0][1], end_time, len(run))
        for version, (run, end_time) in enumerate(zip(runs, end_times), 1)
    ]
