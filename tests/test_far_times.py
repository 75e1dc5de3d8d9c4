"""Tests for timestamps in UTC years 0 and 10000, which are valid ISO 8601 but outside Python's datetime range.

The ticks are synthetic. The topic has two files, so these timestamps also arrive in a later micro-batch.
"""

import pytest

from tests.archives import write_test_archive
from tests.builders import LOADED_AT, at, make_message, make_tick
from tests.compare import assert_rows, run_duckdb, collect_sorted_tuples
from tickloom.queries.catalog import QUERIES, get_reference_sql
from tickloom.queries.lead_asset import LEAD_NAME

FIRST = "0001-01-01T00:00:00+03:00"
LAST = "9999-12-31T23:59:59-03:00"
EXPECTED_MEANS = [
    ("+10000-01-01 02", 1.5),
    ("0000-12-31 21", 1.5),
    ("2024-01-02 10", 1.5),
]


@pytest.fixture(scope="module")
def far_dir(tmp_path_factory):
    def make_ticks(asset_id, price):
        timestamps = FIRST, LAST, "2024-01-02T10:00:00Z"
        return [
            make_tick(asset_id, "10:00", price, last_updated=timestamp, name=LEAD_NAME)
            for timestamp in timestamps
        ]

    history_row = {
        "id": "a",
        "name": LEAD_NAME,
        "current_price": 5.0,
        "processed_to_silver": LOADED_AT,
    }
    return write_test_archive(
        tmp_path_factory.mktemp("far"),
        files=2,
        topic_messages=[
            make_message(1, "11:00", make_ticks("a", 1.0)),
            make_message(2, "12:00", make_ticks("a", 9.0) + make_ticks("b", 2.0)),
        ],
        bronze_ticks=[
            row | {"origin_file": "a.json", "processed_to_bronze": LOADED_AT}
            for row in make_ticks("a", 1.0)
        ],
        tick_history=[
            history_row | {"last_updated": at(f"0{hour}:00")} for hour in range(6)
        ],
    )


@pytest.mark.parametrize(
    "name",
    """
    silver_merge gold_append hourly_mean_late_refresh
    stream_silver stream_hourly_mean stream_sliding_range stream_feed_sessions
    """.split(),
)
def test_query_matches_reference_sql(spark, far_dir, name):
    """Compare timestamps and dates as epoch offsets, and strings without the plus sign of a five-digit year."""
    spark_templates = {
        "timestamp": "unix_micros({})",
        "date": "unix_date({})",
        "string": "ltrim('+', {})",
    }
    duckdb_templates = {
        "timestamp": "epoch_us({})",
        "date": "{} - DATE '1970-01-01'",
        "string": "ltrim({}, '+')",
    }
    result_df = QUERIES[name](spark, far_dir)
    spark_exprs = [
        spark_templates.get(dtype, "{}").format(column)
        for column, dtype in result_df.dtypes
    ]
    duckdb_exprs = ", ".join(
        duckdb_templates.get(dtype, "{}").format(column)
        for column, dtype in result_df.dtypes
    )
    assert_rows(
        result_df.selectExpr(*spark_exprs),
        run_duckdb(f"SELECT {duckdb_exprs} FROM ({get_reference_sql(name)})", far_dir)[
            1
        ],
    )


def test_lake_update_handles_extreme_timestamps(spark, far_dir):
    assert (
        collect_sorted_tuples(
            QUERIES["lake_update"](spark, far_dir), "date_hour_ref", "avg_price"
        )
        == EXPECTED_MEANS
    )


def test_stream_forecast_handles_extreme_timestamps(spark, far_dir):
    assert (
        collect_sorted_tuples(
            QUERIES["stream_forecast"](spark, far_dir).drop("date_hour_ref")
        )
        == [(1.5, 1.5, 5.0)] * 2
    )
