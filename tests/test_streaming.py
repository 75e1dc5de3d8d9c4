"""Tests for the streaming tables. Each micro-batch is run by restarting the job from its checkpoint."""

from datetime import date
from itertools import count
from pathlib import Path

import pytest

from tests.builders import (
    at,
    make_df,
    hourly_series,
    make_message,
    messages,
    silver,
    make_tick,
)
from tests.compare import data_files, collect_sorted_tuples
from tests.failures import stopped_at
from tickloom.forecast.forest import ForestSettings
from tickloom.forecast.next_hour import fit_and_save_model
from tickloom.operators.layers import to_gold
from tickloom.plans.lake import Lake
from tickloom.schemas import WATCH_LIST_SCHEMA
from tickloom.sources.tables import Table
from tickloom.sources.topics import FileTopic
from tickloom.streaming.alerts import PriceAlerts
from tickloom.streaming.daily import DailyChange, DailyClose
from tickloom.streaming.latest_price import LatestPrices
from tickloom.streaming.monitor import LiveMonitor
from tickloom.streaming.ranges import SlidingRanges
from tickloom.streaming.running import AVAILABLE_NOW
from tickloom.streaming.sessions import FeedSessions
from tickloom.streaming.silver import LiveForecasts, LiveHourlyMeans, LiveSilver

OFFSETS = count()


def restart(job):
    job.run(FileTopic(job.lake.path("topic")).stream(job.lake.spark), AVAILABLE_NOW)


def publish_and_process(job, sent_at, *ticks):
    """Publish one snapshot and run the job to process it."""
    FileTopic(job.lake.path("topic")).publish(
        messages(job.lake.spark, make_message(next(OFFSETS), sent_at, list(ticks)))
    )
    restart(job)


def replay_batch(job, batch_id):
    """Replay the last batch by simulating a crash between writing its output and committing it."""
    commits_dir = Path(job.lake.checkpoint(job.name), "commits")
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink()
    restart(job)
    assert (commits_dir / str(batch_id)).exists()


@pytest.mark.parametrize(
    "kind",
    [
        DailyChange,
        LatestPrices,
        LiveSilver,
        LiveHourlyMeans,
        SlidingRanges,
        FeedSessions,
    ],
)
def test_replayed_and_empty_batches_leave_table_unchanged(lake, kind):
    job = kind(lake)
    publish_and_process(job, "09:00", None)
    assert job.table.read_or_empty().count() == 0
    publish_and_process(
        job, "12:00", make_tick("a", "10:00", 1.0), make_tick("b", "01 10:00", 2.0)
    )
    publish_and_process(
        job,
        "11:00",
        make_tick("a", "10:00", 3.0),
        make_tick("a", "10:30", 4.0),
        make_tick("c", "03 10:00", 5.0),
    )
    rows_before = collect_sorted_tuples(job.table.read())
    replay_batch(job, 2)
    publish_and_process(job, "13:00")
    assert collect_sorted_tuples(job.table.read()) == rows_before


@pytest.mark.parametrize("kind", [DailyClose, FeedSessions])
def test_missing_checkpoint_raises_to_prevent_double_counting(lake, kind, monkeypatch):
    publish_and_process(kind(lake), "10:00", make_tick("a", "09:00", 1.0))
    monkeypatch.setattr(
        Lake, "checkpoint", lambda self, stream: self.path(f"elsewhere/{stream}")
    )
    with pytest.raises(FileNotFoundError, match="lost its checkpoint"):
        restart(kind(lake))


def test_monitor_applies_history_limit_across_all_assets(spark, lake):
    job = LiveMonitor(
        lake,
        make_df(spark, WATCH_LIST_SCHEMA, [{"id": "a", "slot": 1, "color": "#010203"}]),
        size=4,
    )
    publish_and_process(
        job, "10:00", make_tick("a", "09:00", 1.0), make_tick("a", "09:10", 2.0)
    )
    assert collect_sorted_tuples(job.cards.read(), "open_price", "last_price") == [
        (1.0, 2.0)
    ]

    publish_and_process(
        job, "10:05", None, make_tick("b", "09:20", 9.0), make_tick("a", "09:05", 3.0)
    )
    replay_batch(job, 1)
    assert job.history.read().count() == 4
    assert collect_sorted_tuples(job.cards.read()) == [
        ("a", date(2024, 1, 2), 2.0, 3.0, 1.0, 50.0)
    ]
    assert collect_sorted_tuples(job.charts.read(), "point", "last_updated") == [
        (1, at("09:10")),
        (2, at("09:05")),
    ]


def test_monitor_extends_lookback_when_latest_messages_are_empty(spark, lake):
    job = LiveMonitor(lake, make_df(spark, WATCH_LIST_SCHEMA, [{"id": "a"}]), size=2)
    older_messages = [
        make_message(minute, f"10:0{minute}", make_tick("a", "09:00", float(minute)))
        for minute in (1, 2, 3)
    ]
    job.apply(
        messages(
            spark,
            *older_messages,
            make_message(4, "10:04", []),
            make_message(5, "10:05", None),
        ),
        batch_id=0,
    )
    assert collect_sorted_tuples(job.charts.read(), "point", "current_price") == [
        (1, 2.0),
        (2, 3.0),
    ]


def test_daily_change_accepts_late_ticks_but_ignores_previous_days(lake):
    job = DailyChange(lake)
    for sent_at, event_time, price, expected in [
        ("10:00", "09:00", 2.0, (2.0, 2.0)),
        ("10:01", "08:00", None, (None, 2.0)),
        ("10:02", "01 23:00", 7.0, (None, 2.0)),
        ("09:59", "08:00", 1.0, (1.0, 2.0)),
        ("10:03", "03 00:00", 5.0, (5.0, 5.0)),
    ]:
        publish_and_process(job, sent_at, make_tick("a", event_time, price))
        assert collect_sorted_tuples(job.table.read(), "open_price", "last_price") == [
            expected
        ]


def test_daily_close_emits_day_once_and_stores_late_ticks_separately(lake):
    job = DailyClose(lake)
    publish_and_process(job, "02 10:00", make_tick("a", "02 09:00", 1.0))
    publish_and_process(
        job,
        "03 01:59:59.999",
        make_tick("a", "02 23:59", 2.0),
        make_tick("a", "03 01:00", 3.0),
    )
    publish_and_process(job, "03 02:00", make_tick("a", "02 00:00", 9.0))
    assert job.closed_days.read().count() == 0

    publish_and_process(job, "03 02:00:00.001")
    expected_closed_days = [("a", date(2024, 1, 2), 1.0, 2.0, 100.0, 2, 3)]
    assert collect_sorted_tuples(job.closed_days.read()) == expected_closed_days

    publish_and_process(job, "03 05:00", make_tick("a", "02 23:59:59", 8.0))
    assert collect_sorted_tuples(job.closed_days.read()) == expected_closed_days
    assert collect_sorted_tuples(job.late_ticks.read(), "current_price") == [
        (8.0,),
        (9.0,),
    ]
    assert collect_sorted_tuples(job.state.read().dropna(subset="id"), "day") == [
        (date(2024, 1, 3),)
    ]


@pytest.mark.parametrize("write", [2, 3])
def test_tick_sent_on_time_but_delivered_after_close_is_late_despite_crash(lake, write):
    job = DailyClose(lake)
    publish_and_process(job, "02 10:00", make_tick("a", "02 09:00", 1.0))
    with stopped_at(Table, "replace", call=write):
        publish_and_process(
            job,
            "03 03:00",
            make_tick("a", "03 02:30", 2.0),
            make_tick("a", "02 23:00", 3.0),
        )
    restart(job)
    replay_batch(job, 1)
    publish_and_process(job, "02 11:00", make_tick("a", "02 10:30", 4.0))
    assert collect_sorted_tuples(job.closed_days.read(), "last_price", "ticks") == [
        (1.0, 1)
    ]
    assert collect_sorted_tuples(
        job.state.read().dropna(subset="id"), "latest.current_price", "ticks"
    ) == [(2.0, 1)]
    assert collect_sorted_tuples(job.late_ticks.read(), "current_price") == [
        (3.0,),
        (4.0,),
    ]


def test_alerts_track_base_price_across_batches_and_skip_late_and_duplicate_ticks(lake):
    job = PriceAlerts(lake, threshold=0.5)
    publish_and_process(
        job, "10:00", make_tick("a", "09:00", 4.0), make_tick("a", "09:10", 5.0)
    )
    late_tick = make_tick("a", "09:05", 99.0)
    duplicate_tick = make_tick("a", "09:10", 99.0)
    with stopped_at(Table, "replace", call=2):
        publish_and_process(
            job,
            "10:01",
            late_tick,
            duplicate_tick,
            make_tick("a", "09:20", 6.0),
            make_tick("a", "09:30", 3.0),
        )
    restart(job)
    replay_batch(job, 1)
    expected = [
        ("a", at("09:20"), 6.0, 4.0, 50.0, "up", 1),
        ("a", at("09:30"), 3.0, 6.0, -50.0, "down", 1),
    ]
    assert collect_sorted_tuples(job.alerts.read()) == expected


@pytest.mark.parametrize(
    "kind", [LiveSilver, LiveHourlyMeans, LiveForecasts, SlidingRanges, FeedSessions]
)
def test_single_tick_does_not_read_or_rewrite_unaffected_partitions(spark, lake, kind):
    if kind is LiveForecasts:
        fit_and_save_model(
            to_gold(silver(spark, *hourly_series("a", range(6)))),
            "A",
            lake.model_path,
            ForestSettings(2),
        )
    job = kind(lake, "A") if kind is LiveForecasts else kind(lake)
    publish_and_process(
        job, "22:00", make_tick("a", "03:00", 1.0), make_tick("b", "09:30", 2.0)
    )
    morning_files = [
        file for file in data_files(lake.root) if file.parent.name.startswith("hour=")
    ]
    for file in morning_files:
        file.write_text("made unreadable for the test")
    publish_and_process(job, "21:00", make_tick("a", "20:00", 3.0))
    evening_files = {
        file for file in data_files(lake.root) if file.parent.name.startswith("hour=")
    } - set(morning_files)
    publish_and_process(job, "20:30", make_tick("a", "20:00", 4.0))
    assert morning_files and all(file.exists() for file in morning_files)
    assert evening_files and not any(file.exists() for file in evening_files)


def test_latest_price_ignores_late_duplicate_and_null_price_ticks(lake):
    job = LatestPrices(lake)
    publish_and_process(
        job, "10:00", make_tick("a", "09:00", 1.0), make_tick("b", "09:00", 5.0)
    )
    late_tick = make_tick("a", "08:00", 2.0)
    duplicate_tick = make_tick("a", "09:00", 3.0)
    null_price_tick = make_tick("a", "09:30", None)
    publish_and_process(
        job,
        "10:01",
        late_tick,
        duplicate_tick,
        null_price_tick,
        make_tick("b", "09:01", 0),
    )
    assert collect_sorted_tuples(job.table.read(), "id", "current_price") == [
        ("a", 1.0),
        ("b", 0.0),
    ]


def test_latest_price_breaks_ties_by_earliest_send_time_regardless_of_arrival_order(
    lake,
):
    job = LatestPrices(lake)
    publish_and_process(job, "10:02", make_tick("a", "09:00", 1.0))
    publish_and_process(
        job, "10:01", make_tick("a", "09:00", 3.0), make_tick("a", "09:00", 2.0)
    )
    publish_and_process(job, "10:03", make_tick("a", "09:00", 4.0))
    assert collect_sorted_tuples(
        job.table.read(), "current_price", "kafka_timestamp"
    ) == [(3.0, at("10:01"))]


def test_live_silver_does_not_rewrite_files_for_new_or_duplicate_ticks(lake):
    job = LiveSilver(lake)
    publish_and_process(job, "10:00", make_tick("a", "09:00", 1.0))
    files_before = data_files(job.table.path)
    publish_and_process(
        job, "10:01", make_tick("a", "09:00", 2.0), make_tick("a", "09:01", 3.0)
    )
    assert files_before < data_files(job.table.path)
    assert collect_sorted_tuples(job.table.read(), "current_price") == [(1.0,), (3.0,)]


def test_earlier_report_reassigns_tick_to_new_name_despite_crash(lake):
    job = LiveHourlyMeans(lake)
    publish_and_process(
        job, "10:00", make_tick("a", "09:00", 1.0), make_tick("a", "08:00", 5.0)
    )
    with stopped_at(Table, "replace", call=2):
        publish_and_process(job, "09:30", make_tick("a", "09:00", 2.0, name="Renamed"))
    restart(job)
    means = collect_sorted_tuples(
        job.table.read(), "name", "date_hour_ref", "avg_price", "ticks"
    )
    assert means == [
        ("A", "2024-01-02 08", 5.0, 1),
        ("Renamed", "2024-01-02 09", 2.0, 1),
    ]


def test_late_tick_merges_sessions_across_midnight(lake):
    job = FeedSessions(lake)
    publish_and_process(
        job, "10:00", make_tick("a", "01 23:00", 1.0), make_tick("a", "02 01:00", 1.0)
    )
    assert job.read().count() == 2
    publish_and_process(
        job, "10:01", make_tick("a", "02 00:00", None), make_tick("a", "02 00:00", None)
    )
    assert collect_sorted_tuples(job.read()) == [
        ("a", at("01 23:00"), at("02 01:00"), 4)
    ]


def test_live_forecasts_update_when_inputs_change(spark, lake):
    fit_and_save_model(
        to_gold(silver(spark, *hourly_series("a", range(1, 31)))), "A", lake.model_path
    )

    def publish_and_collect_forecasts(sent_at, *ticks):
        job = LiveForecasts(lake, "A")
        publish_and_process(job, sent_at, *ticks)
        forecast_rows = collect_sorted_tuples(
            job.table.read(), "date_hour_ref", "previous_price", "prediction"
        )
        return {
            hour[-2:]: (previous_price, prediction)
            for hour, previous_price, prediction in forecast_rows
        }

    initial = publish_and_collect_forecasts(
        "12:00",
        make_tick("a", "05:00", 5.0),
        make_tick("a", "06:00", 6.0),
        make_tick("a", "09:00", 25.0),
    )
    assert {hour: previous_price for hour, (previous_price, _) in initial.items()} == {
        "06": 5.0,
        "09": 6.0,
    }

    updated = publish_and_collect_forecasts("12:01", make_tick("a", "08:00", 24.0))
    assert updated["06"] == initial["06"]
    assert updated["09"][0] == 24.0 and updated["09"][1] > initial["09"][1]

    assert set(
        publish_and_collect_forecasts("12:02", make_tick("a", "07:00", None))
    ) == {"06", "09"}
