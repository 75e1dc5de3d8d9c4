"""Tests for publishing, decoding and validating messages. The corrupted payloads are synthetic."""

import json
from collections import defaultdict

from tests.builders import bronze, make_message, messages, make_tick
from tests.compare import collect_dicts, collect_sorted_tuples
from tickloom.operators.audits import profile_payload_fields
from tickloom.operators.snapshots import decode_messages
from tickloom.plans.messages import publish_responses, quarantine, republish_bronze
from tickloom.queries.messages import publish_snapshots, replay_snapshots
from tickloom.schemas import MESSAGE_KEY, TICK_SCHEMA
from tickloom.sources.archive import Archive
from tickloom.sources.topics import FileTopic, KafkaTopic


def test_published_payloads_round_trip_to_original_quotes(spark, any_dir):
    published = {
        row["poll_id"]: (row["timestamp"], row["quote_count"], json.loads(row["value"]))
        for row in collect_dicts(publish_snapshots(spark, any_dir))
    }
    assert published == {
        row["poll_id"]: (row["polled_at"], len(row["quotes"]), row["quotes"])
        for row in collect_dicts(Archive(spark, any_dir).responses())
        if row["status_code"] == 200 and row["quotes"] is not None
    }


def test_replayed_messages_contain_sorted_distinct_ticks(spark, any_dir):
    rows_by_message = defaultdict(list)
    for row in collect_dicts(Archive(spark, any_dir).bronze()):
        rows_by_message[tuple(row[name] for name in MESSAGE_KEY)].append(row)

    replayed = collect_dicts(replay_snapshots(spark, any_dir))
    assert len(replayed) == sum(None not in key for key in rows_by_message)
    for row in replayed:
        bronze_rows = rows_by_message[tuple(row[name] for name in MESSAGE_KEY)]
        distinct_ticks = {
            tuple(record[name] for name in TICK_SCHEMA.names) for record in bronze_rows
        }
        ticks = sorted(
            distinct_ticks,
            key=lambda values: [(value is not None, value) for value in values],
        )
        assert json.loads(row["value"]) == [
            dict(zip(TICK_SCHEMA.names, values)) for values in ticks
        ]
        assert (row["tick_count"], row["ids"]) == (
            len(ticks),
            [values[0] for values in ticks],
        )
        assert row["kafka_timestamp"] == min(
            filter(None, (record["kafka_timestamp"] for record in bronze_rows)),
            default=None,
        )


def test_consumer_decodes_published_responses(spark, odd_dir, tmp_path):
    responses = Archive(spark, odd_dir).responses()
    topic = FileTopic(str(tmp_path / "topic"), "json")
    publish_responses(responses, topic)
    quotes = responses.filter("status_code = 200").selectExpr("inline(quotes)")
    assert collect_sorted_tuples(
        decode_messages(topic.read(spark)), *TICK_SCHEMA.names
    ) == collect_sorted_tuples(quotes, *TICK_SCHEMA.names)
    assert (
        topic.read(spark).select(*MESSAGE_KEY).dropna().distinct().count()
        == topic.read(spark).count()
    )


def test_consumer_decodes_republished_bronze_rows(spark, tmp_path):
    bronze_df = bronze(
        spark, make_tick("a", "10:00", 1.5), make_tick("b", "10:00", None)
    )
    topic = FileTopic(str(tmp_path / "topic"))
    republish_bronze(bronze_df.union(bronze_df), topic)
    columns = [*MESSAGE_KEY, *TICK_SCHEMA.names]
    assert collect_sorted_tuples(
        decode_messages(topic.read(spark)), *columns
    ) == collect_sorted_tuples(bronze_df, *columns)


def test_quarantine_stores_original_bytes_and_first_rejection_reason(spark, lake):
    expected_reasons = {
        b"": "no_value",
        b"\x1f\x8b\xff": "malformed",
        b'[{"id": "a", "current_price": NaN}]': "malformed",
        b'[{"id": "a"},]': "malformed",
        b"null": "wrong_shape",
        b'[{"id": null}, 7]': "wrong_shape",
        b" [ ] ": "empty",
        b'[{"id": "a"}, null]': "missing_id",
        b'{"launch": {"id": "a"}}': "missing_id",
        b'[{"id": "", "current_price": "?", "last_updated": 7}]': None,
    }
    quarantine(
        messages(
            spark,
            *[
                make_message(offset, "10:00", value)
                for offset, value in enumerate(expected_reasons)
            ],
        ),
        lake.quarantine,
    )
    assert dict(collect_sorted_tuples(lake.quarantine.read(), "value", "reason")) == {
        v: r for v, r in expected_reasons.items() if r
    }


def test_field_profile_distinguishes_types_and_counts_duplicate_keys_once(spark):
    payload = rb"""{"a": 1, "a": "1", "b": "{", "c": {"k": 1, "k": 2}, "d\"": "\\", "": null, "e": false, "'f": -1e3}"""
    profile_df = profile_payload_fields(
        messages(spark, make_message(0, "10:00", payload))
    )
    assert collect_sorted_tuples(
        profile_df, "field_name", "json_type", "occurrences"
    ) == [
        ("", "null", 1),
        ("'f", "number", 1),
        ("a", "string", 1),
        ("b", "string", 1),
        ("c", "object", 1),
        ('d"', "string", 1),
        ("e", "boolean", 1),
    ]


def test_kafka_starting_offsets_default_to_earliest_unless_overridden(spark):
    assert KafkaTopic("broker:9092", "quotes").read_options(spark) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "quotes",
        "startingOffsets": "earliest",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        "maxOffsetsPerTrigger": str(100_000 * spark.sparkContext.defaultParallelism),
    }
    topic_from_latest = KafkaTopic(
        "broker:9092", "quotes", {"startingOffsets": "latest"}
    )
    assert topic_from_latest.read_options(spark)["startingOffsets"] == "latest"
    assert topic_from_latest.write_options()["topic"] == "quotes"
