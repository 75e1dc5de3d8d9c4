"""Tests for the landing stream's output, progress events and failure recovery. Invalid values are synthetic."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from tests.builders import make_message, messages, make_tick
from tests.compare import data_files, collect_dicts, collect_sorted_tuples
from tests.failures import stopped_at
from tickloom.operators.snapshots import decode_messages
from tickloom.plans.incremental import load_new_files
from tickloom.plans.repair import repair_landing
from tickloom.queries.landing import landing_progress
from tickloom.sources import replay
from tickloom.sources.archive import Archive
from tickloom.sources.locations import Location
from tickloom.sources.topics import FileTopic
from tickloom.streaming.landing import run_landing, start_landing
from tickloom.streaming.progress import read_events
from tickloom.streaming.running import AVAILABLE_NOW, ONE_BATCH, Trigger


@pytest.fixture
def topic(lake):
    return FileTopic(lake.path("topic"), options={"maxFilesPerTrigger": "1"})


def publish_batch(spark, topic, *offsets):
    """Publish one micro-batch with a two-tick message for each offset."""
    snapshot = [make_tick("a", "10:00", 1.0), None]
    topic.publish(
        messages(
            spark, *[make_message(offset, "10:01", snapshot) for offset in offsets]
        ).coalesce(1)
    )


def drain(topic, lake, checkpoint="landing", **options):
    run_landing(topic, lake.raw, lake.checkpoint(checkpoint), AVAILABLE_NOW, **options)


def assert_landed_once(lake, *offsets):
    assert collect_sorted_tuples(lake.raw.rows().groupBy("offset").count()) == [
        (offset, 2) for offset in offsets
    ]


def test_rows_have_utc_timestamps_and_one_ingestion_time_per_batch(spark, lake, topic):
    publish_batch(spark, topic, 1, 2)
    publish_batch(spark, topic, 3)
    drain(topic, lake)
    landed_df = lake.raw.rows()
    assert collect_sorted_tuples(landed_df.groupBy("ingested_at").count(), "count") == [
        (2,),
        (4,),
    ]
    assert collect_sorted_tuples(landed_df.select("kafka_timestamp").distinct()) == [
        ("2024-01-02T10:01:00.000Z",)
    ]


def test_running_stream_ingests_new_messages(spark, lake, topic):
    publish_batch(spark, topic, 1)
    query = start_landing(
        topic, lake.raw, lake.checkpoint("landing"), Trigger("100 milliseconds")
    )
    try:
        publish_batch(spark, topic, 2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_landed_once(lake, 1, 2)


def test_restart_ingests_only_new_messages(spark, lake, topic):
    publish_batch(spark, topic, 1)
    drain(topic, lake)
    publish_batch(spark, topic, 2)
    drain(topic, lake)
    files_before = data_files(lake.raw.path)
    drain(topic, lake)
    assert data_files(lake.raw.path) == files_before
    assert_landed_once(lake, 1, 2)


@pytest.mark.parametrize("sink_committed", [True, False])
def test_batch_interrupted_before_commit_lands_exactly_once(
    spark, lake, topic, sink_committed
):
    publish_batch(spark, topic, 1)
    publish_batch(spark, topic, 2)
    drain(topic, lake)
    commit_logs = [
        Path(lake.checkpoint("landing"), "section-0", "commits"),
        Path(lake.raw.commit_log(0).path),
    ]
    for log_dir in commit_logs[: 1 if sink_committed else 2]:
        (log_dir / "1").unlink()
        (log_dir / ".1.crc").unlink()
    drain(topic, lake)
    assert lake.raw.last_section() == 0
    assert_landed_once(lake, 1, 2)


@pytest.mark.parametrize("in_offset_order", [True, False])
def test_landing_recovers_from_repeated_checkpoint_loss(
    spark, lake, topic, in_offset_order
):
    topic = replace(topic, in_offset_order=in_offset_order)
    batches = (
        [(1, 63), (64, 65), (200,), (2**33,)]
        if in_offset_order
        else [(63, 200), (1, 2**33), (65,), (64,)]
    )
    for offsets, checkpoint in zip(batches, ["first", "second", "third", "third"]):
        publish_batch(spark, topic, *offsets)
        drain(topic, lake, checkpoint)
    assert lake.raw.last_section() == 2
    assert_landed_once(lake, 1, 63, 64, 65, 200, 2**33)

    load_new_files(lake.raw, lake.bronze)
    assert lake.bronze.read().count() == 6


def test_restoring_stale_checkpoint_does_not_lose_or_duplicate_messages(
    spark, lake, topic
):
    publish_batch(spark, topic, 1)
    drain(topic, lake)
    shutil.copytree(lake.checkpoint("landing"), lake.checkpoint("copy"))
    publish_batch(spark, topic, 2)
    drain(topic, lake)
    publish_batch(spark, topic, 3)
    drain(FileTopic(topic.path), lake, "copy")
    assert_landed_once(lake, 1, 2, 3)


@pytest.mark.parametrize(
    "files", [[(1, 2, 3, 4)], [(1, 2), (3,), (4,)]], ids=["one file", "three files"]
)
def test_one_batch_trigger_ingests_only_part_of_topic(spark, lake, topic, files):
    for offsets in files:
        publish_batch(spark, topic, *offsets)
    batched_topic = replay.split_into_batches(spark, topic)
    assert (batched_topic.path == topic.path) == (len(files) > 1)
    run_landing(batched_topic, lake.raw, lake.checkpoint("landing"), ONE_BATCH)
    assert 0 < lake.raw.lines().count() < 8


def test_replay_delivers_all_messages_in_order_and_respects_batch_size(
    spark, lake, odd_dir, monkeypatch
):
    source = Archive(spark, odd_dir).topic()
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        replay,
        "BATCH_BYTES_PER_CORE",
        Location(spark, source.path).size() // (3 * cores),
    )
    timestamps = collect_sorted_tuples(source.read(spark), "timestamp")
    replayed = [
        collect_sorted_tuples(replay_topic.read(spark), "timestamp")
        for replay_topic in replay.replay_in_arrival_order(spark, source, lake.root)
    ]
    assert len(replayed) >= 3 and replayed[-1] == timestamps
    assert all(prefix == timestamps[: len(prefix)] for prefix in replayed)


def test_repair_restores_lost_batch_exactly_once_after_interruption(spark, lake, topic):
    publish_batch(spark, topic, 1, 3)
    drain(topic, lake)
    files_before = data_files(lake.raw.path)
    publish_batch(spark, topic, 2, 4)
    with stopped_at(Location, "rename"):
        repair_landing(topic.read(spark), lake.raw)
    assert_landed_once(lake, 1, 3)
    assert [repair_landing(topic.read(spark), lake.raw).count() for _ in range(2)] == [
        2,
        0,
    ]
    assert_landed_once(lake, 1, 2, 3)
    assert files_before < data_files(lake.raw.path)


def test_progress_counts_messages_and_logs_no_batches_for_idle_runs(spark, lake, topic):
    topic.publish(
        messages(
            spark, make_message(1, "10:00", None), make_message(2, "10:00", b"oops")
        ).coalesce(1)
    )
    publish_batch(spark, topic, 3)
    for _ in range(2):
        drain(topic, lake, progress=lake.path("progress"))
    events = read_events(spark, lake.path("progress"))
    assert collect_sorted_tuples(events.groupBy("event").count()) == [
        ("batch", 2),
        ("start", 2),
        ("stop", 2),
    ]
    assert collect_sorted_tuples(
        events.filter("duration_ms > 0"), "batch_id", "messages"
    ) == [(0, 2), (1, 1)]
    assert events.select("stream_id").distinct().count() == 1


def test_progress_accounts_for_every_message(spark, odd_dir):
    messages_df = Archive(spark, odd_dir).messages()
    assert collect_dicts(landing_progress(spark, odd_dir)) == [
        {
            "starts": 1,
            "stops": 1,
            "batches": 3,
            "messages": messages_df.count(),
            "landed_rows": decode_messages(messages_df).count(),
        }
    ]
