"""Tests for bronze data quality checks against hand-calculated results."""

import math

import pytest

from tests.builders import bronze, to_iso_string, make_tick
from tests.compare import collect_dicts, collect_sorted_tuples
from tickloom.operators.layers import to_silver
from tickloom.operators.quality import (
    count_quality_issues,
    compute_lateness_stats,
    find_price_conflicts,
)


def test_price_conflicts_report_price_retained_in_silver(spark):
    message_metadata = {"offset": 99, "kafka_timestamp": to_iso_string("12:00")}
    bronze_df = bronze(
        spark,
        *[
            make_tick("tied", "10:00", price, **message_metadata)
            for price in (None, 2.0, 1.0, 1.0)
        ],
        *[make_tick("unpriced first", "10:00", price) for price in (None, 5.0)],
    )
    conflicts = find_price_conflicts(bronze_df)
    assert collect_sorted_tuples(conflicts.drop("last_updated")) == [
        ("tied", 4, 3, 1.0, 2.0, 1.0),
        ("unpriced first", 2, 2, 5.0, 5.0, None),
    ]
    assert collect_sorted_tuples(
        conflicts, "id", "kept_price"
    ) == collect_sorted_tuples(to_silver(bronze_df), "id", "current_price")


@pytest.mark.parametrize("copies", [1, 5], ids=["sparse", "crowded"])
def test_edge_cases_yield_same_conflicts_regardless_of_duplication(spark, copies):
    edge_case_ticks = [
        *[make_tick(None, "10:00", price) for price in (2.0, 1.0)],
        *[make_tick("nan", "10:00", price) for price in (math.nan, 1.0, math.nan)],
        *[make_tick("zero", "10:00", price) for price in (-0.0, 0.0, None, None)],
        *[make_tick("zero", "11:00", price) for price in (-0.0, 0.0)],
        *[
            make_tick("untimed", "10:00", price, last_updated=text)
            for text in (None, "n/a")
            for price in (1.0, 2.0)
        ],
        make_tick("spelled", "10:00", 1.0, kafka_timestamp=None),
        make_tick(
            "spelled",
            "10:00",
            2.0,
            last_updated="2024-01-02 07:00-03:00",
            partition=None,
            offset=None,
        ),
    ]
    regular_ticks = [
        make_tick(asset_id, f"12:{minute:02}", 1.0)
        for asset_id in {row["id"] for row in edge_case_ticks}
        for minute in range(60)
    ]
    conflicts = find_price_conflicts(
        bronze(spark, *(edge_case_ticks + regular_ticks) * copies)
    )
    expected = [
        (None, 2 * copies, 2, 1.0, 2.0, 2.0),
        ("nan", 3 * copies, 2, 1.0, math.nan, math.nan),
        ("spelled", 2 * copies, 2, 1.0, 2.0, 2.0),
        ("zero", 4 * copies, 2, 0.0, 0.0, 0.0),
    ]
    # Compare reprs so that NaN equals itself and -0.0 differs from 0.0.
    assert repr(collect_sorted_tuples(conflicts.drop("last_updated"))) == repr(expected)


def test_ticks_with_same_kafka_timestamp_are_not_late_relative_to_each_other(spark):
    def make_ticks(sent_at, *event_times):
        return [
            make_tick("a", event_time, 1.0, kafka_timestamp=to_iso_string(sent_at))
            for event_time in event_times
        ]

    bronze_df = bronze(
        spark,
        *make_ticks("01:00", "00:30", "00:10"),
        *make_ticks("02:00", "00:30", "00:20", "01 23:30", "01 23:30"),
    )
    assert collect_sorted_tuples(compute_lateness_stats(bronze_df)) == [
        ("a", 6, 3, 2, 3600.0)
    ]


def test_row_is_counted_for_each_failed_quality_check(spark):
    bronze_df = bronze(
        spark,
        make_tick("a", "10:00", None, name="", last_updated=None),
        make_tick("a", "10:00", 0.0, name=None, last_updated=""),
        make_tick("a", "10:00", -1.0, name=" "),
    )
    assert collect_dicts(count_quality_issues(bronze_df).drop("id")) == [
        {
            "row_count": 3,
            "null_prices": 1,
            "nonpositive_prices": 2,
            "null_times": 1,
            "unreadable_times": 1,
            "missing_names": 2,
            "repeated_rows": 1,
        }
    ]
