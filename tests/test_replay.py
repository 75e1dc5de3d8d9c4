"""Tests for replaying a stored topic in order with bounded data per task. The messages are synthetic."""

import pytest
from pyspark.sql.functions import regexp_extract

from tests.archives import write_test_archive
from tests.builders import make_message, make_tick
from tests.compare import assert_matches_sql, collect_sorted_tuples
from tickloom.plans.lake import Lake
from tickloom.queries import layers, live
from tickloom.sources import replay
from tickloom.sources.archive import Archive
from tickloom.streaming.running import AVAILABLE_NOW, await_all

MESSAGE_COUNT = 216


@pytest.fixture(scope="module")
def burst_dir(tmp_path_factory):
    """Write an archive with three days of unordered, highly compressible messages. A third share one timestamp."""
    rows = []
    for offset in range(MESSAGE_COUNT):
        hour = offset * 31 % 71
        sent_at = (
            f"{2 + hour // 24:02} {hour % 24:02}:{offset % 60:02}"
            if offset % 3
            else "03 12:00"
        )
        snapshot = [
            make_tick(
                f"asset-{offset % 5}", sent_at, 100.0 + offset % 7, notes="x" * 1000
            )
        ]
        rows.append(make_message(offset, sent_at, snapshot))
    return write_test_archive(tmp_path_factory.mktemp("burst"), topic_messages=rows)


@pytest.fixture
def lake(lake, monkeypatch):
    """Use the test lake as the queries' scratch lake and limit each replay task to about a dozen messages."""
    monkeypatch.setattr(Lake, "scratch", lambda spark: lake)
    monkeypatch.setattr(replay, "_TASK_BYTES", 15_000)
    return lake


def assert_sorted_in_small_chunks(lake):
    task_id = regexp_extract("_metadata.file_name", r"part-(\d+)", 1)
    row_counts = [
        count
        for _, count in lake.spark.read.parquet(lake.path("topic"))
        .groupBy(task_id)
        .count()
        .collect()
    ]
    assert sum(row_counts) == MESSAGE_COUNT and max(row_counts) <= 15


def test_multi_chunk_replay_step_is_one_batch_and_keeps_equal_timestamps_together(
    spark, lake, burst_dir
):
    source = Archive(spark, burst_dir).topic()
    batches = []
    for topic in replay.replay_in_arrival_order(spark, source, lake.path("topic")):
        writer = topic.stream(spark).writeStream
        writer = writer.foreachBatch(
            lambda batch_df, _: batches.append(
                collect_sorted_tuples(batch_df, "timestamp", "offset", "value")
            )
        )
        await_all(
            [AVAILABLE_NOW.start(writer, lake.checkpoint("batches"))], AVAILABLE_NOW
        )
    first_batch, second_batch = batches
    assert first_batch + second_batch == collect_sorted_tuples(
        source.read(spark), "timestamp", "offset", "value"
    )
    assert first_batch[-1][0] < second_batch[0][0]
    assert_sorted_in_small_chunks(lake)


def test_price_alerts_consume_full_topic_in_small_chunks(spark, lake, burst_dir):
    alerts = live.stream_price_alerts(spark, burst_dir)
    assert not alerts.isEmpty()
    assert_matches_sql(alerts, live.STREAM_PRICE_ALERTS_SQL, burst_dir)
    assert_sorted_in_small_chunks(lake)


def test_daily_close_consumes_full_topic_in_small_chunks(spark, lake, burst_dir):
    daily_closes = live.stream_daily_close(spark, burst_dir)
    assert daily_closes.count() == 10
    assert_matches_sql(daily_closes, live.STREAM_DAILY_CLOSE_SQL, burst_dir)
    assert_sorted_in_small_chunks(lake)


def test_lake_update_consumes_full_topic_in_small_chunks_across_two_loads(
    spark, lake, burst_dir
):
    means = layers.lake_update(spark, burst_dir)
    assert_matches_sql(
        means.drop("avg_price"), layers.HOURLY_TICK_COUNTS_SQL, burst_dir
    )
    assert lake.bronze.read().select("processed_to_bronze").distinct().count() == 2
    assert_sorted_in_small_chunks(lake)
