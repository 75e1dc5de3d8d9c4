"""Tests for daily metrics, charts and indicators against hand-calculated results."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import at, make_df, hourly_series, silver
from tests.compare import assert_rows, collect_sorted_tuples
from tickloom.operators import charts, daily, hourly, indicators, quality, sessions
from tickloom.operators.history import get_latest_ticks
from tickloom.operators.layers import to_gold
from tickloom.operators.selection import filter_assets
from tickloom.schemas import WATCH_LIST_SCHEMA
from tickloom.sources.archive import Archive
from tickloom.sources.tables import create_local_dataframe

FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)


@pytest.fixture
def arrivals(spark):
    """Return ticks in arrival order, ending with a late-arriving tick from the previous day."""
    ticks = [
        ("a", "01 23:59", 90),
        ("a", "00:01", 100),
        ("b", "00:01", 0),
        ("a", "08:00", 104),
        ("b", "08:00", 5),
    ]
    ticks += [("a", "09:00", 110), ("a", "01 23:58", 80)]
    rows = [
        (arrival, asset_id, at(time), float(price))
        for arrival, (asset_id, time, price) in enumerate(ticks, 1)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "arrival int, id string, last_updated timestamp, current_price double",
    )


def test_late_tick_does_not_affect_latest_day_in_event_time_order(arrivals):
    expected = [
        ("a", SECOND, 100.0, 110.0, 10.0, 10.0, False),
        ("b", SECOND, 0.0, 5.0, 5.0, None, False),
    ]
    assert_rows(daily.compute_latest_daily_change(arrivals), expected)


def test_late_tick_moves_latest_day_back_in_arrival_order(arrivals):
    ticks = filter_assets(arrivals, "id", ["a", "A"])
    assert_rows(
        daily.compute_latest_daily_change(ticks, ["arrival"]),
        [("a", FIRST, 90.0, 80.0, -10.0, -100 / 9, True)],
    )
    assert collect_sorted_tuples(
        daily.filter_to_latest_day(ticks, ["arrival"]), "arrival"
    ) == [(1,), (7,)]


def test_truncated_history_changes_open_price(arrivals):
    changes = daily.compute_latest_daily_change(
        get_latest_ticks(arrivals.filter("arrival < 7"), 3, ["arrival"]), ["arrival"]
    )
    assert collect_sorted_tuples(changes, "id", "open_price", "last_price") == [
        ("a", 104.0, 110.0),
        ("b", 5.0, 5.0),
    ]


def test_hourly_means_from_gold_and_silver_match(spark, odd_dir):
    ticks = Archive(spark, odd_dir).silver()
    assert_rows(
        hourly.compute_hourly_means_from_gold(to_gold(ticks)),
        collect_sorted_tuples(hourly.compute_hourly_means_from_silver(ticks)),
    )


def test_time_weighted_mean_weights_prices_by_duration(spark):
    means = hourly.compute_time_weighted_means(
        silver(spark, ("a", "10:30", 1.0), ("a", "10:40", 4.0), ("a", "13:15", 8.0))
    )
    assert_rows(
        means,
        [("a", "2024-01-02 10", 3.0, 1800.0), ("a", "2024-01-02 13", 7.0, 3600.0)],
    )


def test_rolling_change_uses_base_price_at_least_one_day_old(spark):
    prices = {"01 10:00": 2.0, "02 09:59:59": 9.0, "02 10:00": 4.0, "20 00:00": 1.0}
    ticks = silver(spark, *[("a", time, price) for time, price in prices.items()])
    changes = collect_sorted_tuples(
        indicators.rolling_change(ticks), "current_price", "delta_pct"
    )
    assert changes == [(1.0, -75.0), (2.0, None), (4.0, 100.0), (9.0, None)]


@pytest.mark.parametrize("start", ["23:30:00", "23:59:59.999"])
def test_reference_price_is_valid_for_exactly_one_hour_from_its_timestamp(spark, start):
    cases = [(-1, None), (0, 0.5), (3_600_000_000, 0.5), (3_600_000_001, None)]
    asset_ticks = [
        ("b", at(start) + timedelta(microseconds=micros), 1.0) for micros, _ in cases
    ]
    ticks = silver(spark, ("lead", start, 2.0), ("lead", "03 00:10", 0.0), *asset_ticks)
    relative_prices = collect_sorted_tuples(
        indicators.compute_relative_prices(ticks, "lead"),
        "last_updated",
        "relative_price",
    )
    assert [price for _, price in relative_prices] == [price for _, price in cases]


def test_drawdown_starts_at_first_occurrence_of_peak(spark):
    ticks = silver(
        spark,
        *hourly_series("a", [4, 8, 8, 2, 16, 4]),
        *hourly_series("rising", [1, 2]),
    )
    assert collect_sorted_tuples(indicators.compute_max_drawdowns(ticks)) == [
        ("a", at("01:30"), 8.0, at("03:30"), 2.0, 75.0),
        ("rising", at("00:30"), 1.0, at("00:30"), 1.0, 0.0),
    ]


def test_correlation_and_beta_against_watch_list_assets(spark):
    prices = {"w": [1, 3, 2, 5, 4], "twice": [1, 9, 4, 25, 16], "flat": [7] * 5}
    ticks = silver(
        spark,
        *[
            tick
            for asset_id, series in prices.items()
            for tick in hourly_series(asset_id, series)
        ],
    )
    watch_list = make_df(spark, WATCH_LIST_SCHEMA, [{"id": "w"}, {"id": "flat"}])
    assert_rows(
        indicators.compute_watch_list_correlations(ticks, watch_list, min_hours=4).drop(
            "shared_hours"
        ),
        [
            ("twice", "w", 1.0, 2.0),
            ("flat", "w", None, 0.0),
            ("twice", "flat", None, None),
            ("w", "flat", None, None),
        ],
    )


def test_spike_must_strictly_exceed_threshold_against_both_neighbours(spark):
    spikes = quality.find_price_spikes(
        silver(spark, *hourly_series("a", [9, 1, 2, 1, 3, 1, 3, 99]))
    )
    assert collect_sorted_tuples(spikes, "last_updated", "direction") == [
        (at("04:30"), "high"),
        (at("05:30"), "low"),
    ]


def test_interval_of_exactly_one_hour_is_not_a_gap(spark):
    ticks = silver(
        spark,
        ("a", "10:00", 1.0),
        ("a", "11:00", None),
        ("a", "12:00:00.001", 1.0),
        ("a", "15:00", 1.0),
    )
    assert collect_sorted_tuples(
        sessions.find_tick_gaps(ticks), "gap_seconds", "missing_hours"
    ) == [(3600.001, 0), (10799.999, 2)]


def test_downsampling_is_exact_over_thousands_of_years(spark):
    ticks = silver(
        spark, *[("a", datetime(year, 1, 1), 1.0) for year in (1, 5100, 9999)]
    )
    assert collect_sorted_tuples(charts.downsample(ticks), "bucket") == [
        (0,),
        (127,),
        (249,),
    ]


def test_downsampling_preserves_endpoints_and_price_extremes(spark, odd_dir):
    ticks = (
        Archive(spark, odd_dir)
        .silver()
        .dropna(subset=["last_updated", "current_price"])
    )
    downsampled_df = charts.downsample(ticks, buckets=3)
    min_max_aggs = [
        agg_func(name)
        for agg_func in (F.min, F.max)
        for name in ("last_updated", "current_price")
    ]
    assert collect_sorted_tuples(
        downsampled_df.groupBy("id").agg(*min_max_aggs)
    ) == collect_sorted_tuples(ticks.groupBy("id").agg(*min_max_aggs))
    assert (
        max(
            count
            for _, count in collect_sorted_tuples(downsampled_df.groupBy("id").count())
        )
        <= 12
    )
