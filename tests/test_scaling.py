"""Query plan and data skew tests that check scalability on large inputs."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, timestamp_micros, when

from tests.compare import assert_rows, collect_sorted_tuples
from tickloom.functions.times import DAY
from tickloom.operators import charts, indicators, smoothing
from tickloom.operators.layers import (
    drop_null_keys,
    compute_silver_changes,
    to_bronze,
    to_gold,
    to_silver,
    with_parsed_timestamp,
)
from tickloom.operators.quality import _in_skewed_bucket, find_price_conflicts
from tickloom.operators.selection import (
    join_watch_list,
    filter_assets,
    filter_timestamped,
    join_watch_list_with_pushdown,
)
from tickloom.queries.catalog import QUERIES
from tickloom.sources.archive import Archive
from tickloom.sources.raw import parse_raw_rows
from tickloom.sources.tables import create_local_dataframe

ROWS = 60_000

ORDERED_BY_ASSET = """
    price_series chart_downsample smoothed_price rolling_24h_change price_in_lead_asset max_drawdown daily_volatility
    time_weighted_hourly_mean price_spikes late_ticks latest_day_ticks daily_change watch_list_correlation feed_gaps
""".split()


@pytest.fixture
def spark(spark):
    """Return a session with broadcast joins and AQE disabled to simulate planning for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


@pytest.mark.parametrize("name", ORDERED_BY_ASSET)
def test_plan_avoids_full_asset_windows_and_cross_joins(spark, data_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, data_dir))
    assert not re.search(
        r"CartesianProduct|NestedLoop|Broadcast|SinglePartition|Python", plan
    )
    assert not re.search(
        r"windowspecdefinition\(id, (last_updated|at|sent|_w\d+) ", plan
    )


@pytest.mark.parametrize(
    "hot_pace", [1, 20 * DAY // ROWS], ids=["in one burst", "over weeks"]
)
@pytest.mark.parametrize(
    "operator",
    [
        charts.numbered_points,
        smoothing.smooth,
        indicators.rolling_change,
        lambda df: indicators.compute_relative_prices(df, "1"),
    ],
)
def test_skewed_asset_is_distributed_across_partitions(spark, operator, hot_pace):
    row_index = col("number")
    is_hot_key = row_index % 3 == 0
    ticks_df = (
        spark.range(ROWS)
        .toDF("number")
        .select(
            when(is_hot_key, "hot")
            .otherwise((row_index % 200).cast("string"))
            .alias("id"),
            timestamp_micros(
                row_index * when(is_hot_key, hot_pace).otherwise(20 * DAY // ROWS)
            ).alias("last_updated"),
            (row_index % 7 + 1.0).alias("current_price"),
        )
    )
    result_df = operator(ticks_df)
    partition_sizes = (
        result_df.groupBy(spark_partition_id())
        .agg(count("*"), F.max(F.hash(*result_df.columns)))
        .collect()
    )
    assert (
        len(partition_sizes) == 16
        and max(size for _, size, _ in partition_sizes) < 1.5 * ROWS / 16
    )


def test_ticks_are_partially_deduplicated_before_shuffle(spark, data_dir, plan_of):
    post_shuffle, pre_shuffle = plan_of(
        to_silver(Archive(spark, data_dir).bronze())
    ).split("Exchange")
    assert re.search(r"WindowGroupLimit .* Final", post_shuffle) and re.search(
        r"WindowGroupLimit .* Partial", pre_shuffle
    )


def make_offset_reports(spark, tick_expr: str, price_expr: str):
    """Generate reports for 200 assets, deriving tick number and price from SQL expressions over ``offset``."""
    return (
        spark.range(ROWS)
        .toDF("offset")
        .selectExpr(
            f"string(({tick_expr}) % 200) AS id",
            f"string(timestamp_ntz'2024-01-02' + make_interval(0, 0, 0, 0, 0, 0, {tick_expr})) AS last_updated",
            f"double({price_expr}) AS current_price",
            "'2024-01-03T00:00:00Z' AS kafka_timestamp",
            "0L AS partition",
            "offset",
        )
    )


def test_price_conflicts_use_single_shuffle_with_few_duplicates(spark, plan_of):
    conflicts_df = find_price_conflicts(
        make_offset_reports(spark, "greatest(offset, 1)", "offset")
    )
    assert plan_of(conflicts_df).count("Exchange") == 1
    assert collect_sorted_tuples(conflicts_df.drop("last_updated")) == [
        ("1", 2, 2, 0.0, 1.0, 0.0)
    ]


def test_price_conflicts_use_partial_aggregation_with_many_duplicates(spark, plan_of):
    plan = plan_of(
        find_price_conflicts(make_offset_reports(spark, "offset div 10", "1"))
    )
    assert "Window" not in plan and "partial_count" in plan.split("Exchange")[-1]


@pytest.mark.parametrize("prices", [3, ROWS // 5], ids=["few prices", "all different"])
def test_price_conflicts_handle_skewed_key_separately(spark, prices):
    reports_df = make_offset_reports(
        spark, "if(offset % 5 = 0, 0, offset)", f"(offset div 5) % {prices}"
    )
    non_skewed_df = reports_df.filter(~_in_skewed_bucket(reports_df))
    assert (
        non_skewed_df.filter("id = '0'").isEmpty() and non_skewed_df.count() > ROWS / 2
    )
    assert collect_sorted_tuples(
        find_price_conflicts(reports_df).drop("last_updated")
    ) == [("0", ROWS // 5, prices, 0.0, prices - 1, 0.0)]


def test_merge_shuffles_each_side_once(spark, data_dir, plan_of):
    archive = Archive(spark, data_dir)
    assert (
        plan_of(compute_silver_changes(archive.bronze(), archive.silver())).count(
            "Exchange"
        )
        == 2
    )


def test_bronze_load_does_not_shuffle(spark, data_dir, lake, plan_of):
    assert "Exchange" not in plan_of(
        lake.bronze._laid_out(to_bronze(Archive(spark, data_dir).bronze()))
    )


def test_append_sorts_without_range_partitioning(spark, data_dir, lake, plan_of):
    plan = plan_of(
        lake.gold._laid_out(
            to_gold(Archive(spark, data_dir).silver()), across_files=False
        )
    )
    assert "Sort" in plan and "rangepartitioning" not in plan


def test_filters_do_not_reevaluate_parsing_expressions(spark, data_dir, plan_of):
    parsed_df = parse_raw_rows(Archive(spark, data_dir).landed_lines())
    assert not re.search(
        r"Filter .*(from_json|RLIKE)",
        plan_of(filter_timestamped(with_parsed_timestamp(drop_null_keys(parsed_df)))),
    )


def test_scan_prunes_columns_and_pushes_down_asset_filter(spark, data_dir, plan_of):
    plan = plan_of(
        filter_assets(to_gold(Archive(spark, data_dir).silver()), "name", ["Some"])
    )
    assert "EqualTo(name,Some)" in plan
    assert (
        "ReadSchema: struct<name:string,current_price:double,last_updated:timestamp>"
        in plan
    )


@pytest.mark.parametrize(("most_listed", "is_pushed"), [(1000, True), (1, False)])
def test_watch_list_is_pushed_down_only_within_size_limit(
    spark, data_dir, plan_of, most_listed, is_pushed
):
    archive = Archive(spark, data_dir)
    watched_df = join_watch_list_with_pushdown(
        archive.silver(), archive.watch_list(), most_listed
    )
    assert ("In(id, [" in plan_of(watched_df)) == is_pushed
    assert_rows(
        watched_df,
        collect_sorted_tuples(join_watch_list(archive.silver(), archive.watch_list())),
    )


@pytest.mark.parametrize("ids", [[], [(None,)]], ids=["empty", "null"])
def test_watch_list_without_ids_returns_no_rows(spark, data_dir, ids):
    assert (
        join_watch_list_with_pushdown(
            Archive(spark, data_dir).silver(),
            create_local_dataframe(spark, ids, "id string"),
        ).count()
        == 0
    )


def test_correlation_join_is_partitioned_by_hour_and_lane(spark, data_dir, plan_of):
    plan = plan_of(QUERIES["watch_list_correlation"](spark, data_dir))
    assert (
        plan.count("hashpartitioning(hour, lane, ")
        == plan.count("hashpartitioning(hour, ")
        == 2
    )
