"""Tests that approximate queries stay within tolerance of exact results."""

from math import ceil, floor

import pytest

from tests.compare import collect_dicts, run_duckdb
from tickloom.queries import sql_parts as sql
from tickloom.queries.quality import (
    approx_distinct_ticks,
    approx_latency_percentiles,
    approx_price_quantiles,
)


@pytest.fixture(scope="module")
def data_dir(data_root):
    """Use the largest dataset, since sketches are exact on small groups."""
    return f"{data_root}/sf0.1"


def assert_rank_within_tolerance(estimate, values, quantile, tolerance):
    min_rank = floor((quantile - tolerance) * len(values))
    max_rank = ceil((quantile + tolerance) * len(values))
    assert estimate in sorted(values)[max(min_rank, 1) - 1 : max_rank]


def test_price_quantile_rank_error_is_within_one_percent(spark, any_dir):
    _, exact_rows = run_duckdb(
        f"SELECT id, last_updated::DATE, list(current_price) FROM {sql.PRICED_TICKS} GROUP BY ALL",
        any_dir,
    )
    estimates = {
        (row["id"], row["day"]): row
        for row in collect_dicts(approx_price_quantiles(spark, any_dir))
    }
    assert len(estimates) == len(exact_rows)
    for asset_id, day, prices in exact_rows:
        assert estimates[asset_id, day]["ticks"] == len(prices)
        for column, quantile in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert_rank_within_tolerance(
                estimates[asset_id, day][column], prices, quantile, 0.01
            )


def test_latency_percentile_rank_error_is_within_a_tenth_of_a_percent(spark, any_dir):
    sent_at, quoted_at, ingested_at = map(
        sql.instant, ("kafka_timestamp", "last_updated", "ingested_at")
    )
    latency_sql = f"""
        SELECT ({sent_at})::DATE AS day, unnest(['source', 'landing']) AS stage,
               unnest([epoch_us({sent_at}) - epoch_us({quoted_at}), epoch_us({ingested_at}) - epoch_us({sent_at})]) / 1e6 AS delay
        FROM bronze_ticks
    """
    _, exact_rows = run_duckdb(
        f"SELECT day, stage, list(delay) FROM ({latency_sql}) WHERE delay NOT NULL GROUP BY ALL",
        any_dir,
    )
    estimates = {
        (row["day"], row["stage"]): row
        for row in collect_dicts(approx_latency_percentiles(spark, any_dir))
    }
    assert len(estimates) == len(exact_rows)
    for day, stage, latencies in exact_rows:
        assert (
            estimates[day, stage]["row_count"],
            estimates[day, stage]["max_seconds"],
        ) == (len(latencies), max(latencies))
        for column, quantile in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert_rank_within_tolerance(
                estimates[day, stage][column], latencies, quantile, 0.001
            )


def test_approx_distinct_counts_are_within_five_percent(spark, any_dir):
    counts_sql = f"""
        SELECT coalesce(last_updated::DATE::TEXT, 'all'), count(*),
               count(DISTINCT id), count(DISTINCT (id, last_updated))
        FROM {sql.typed_ticks_sql("bronze_ticks")} WHERE last_updated IS NOT NULL GROUP BY ROLLUP (last_updated::DATE)
    """
    _, exact_rows = run_duckdb(counts_sql, any_dir)
    estimates = {
        row["period"]: row
        for row in collect_dicts(approx_distinct_ticks(spark, any_dir))
    }
    assert len(estimates) == len(exact_rows)
    for period, row_count, asset_count, tick_count in exact_rows:
        assert estimates[period]["row_count"] == row_count
        assert estimates[period]["assets"] == pytest.approx(asset_count, rel=0.05)
        assert estimates[period]["distinct_ticks"] == pytest.approx(
            tick_count, rel=0.05
        )
