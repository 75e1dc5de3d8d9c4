"""End-to-end CLI tests, from topic ingestion to forecasting."""

import shlex

import pytest

from tests.compare import assert_matches_sql, collect_sorted_tuples
from tickloom.cli import build_parser, run
from tickloom.queries import hourly, landing, live
from tickloom.queries.lead_asset import LEAD_NAME
from tickloom.sources.archive import Archive
from tickloom.sources.replay import replay_in_arrival_order


@pytest.fixture
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture
def tickloom(spark, capsys):
    """Return a function that runs a CLI command and returns its stdout."""

    def run_command(command):
        run(spark, build_parser().parse_args(shlex.split(command)))
        return capsys.readouterr().out

    return run_command


def test_batch_commands(tickloom, lake, data_dir):
    tickloom(
        f"land --lake {lake.root} --topic {data_dir}/topic_messages.parquet --drain"
    )
    assert LEAD_NAME in tickloom(
        f"run-batch --lake {lake.root} --asset {LEAD_NAME} --trees 5"
    )
    assert_matches_sql(lake.gold.read(), landing.TOPIC_TO_GOLD_SQL, data_dir)
    assert "tendencia" in tickloom(
        f"forecast --lake {lake.root} --asset {LEAD_NAME} --trees 5 --exact-shift"
    )
    assert f"|{lake.gold.read().count()}|" in tickloom(
        f"sql --lake {lake.root} 'SELECT count(*) AS n FROM silver'"
    )
    assert "repeated_rows" in tickloom(f"audit --lake {lake.root} --pattern '*.json'")
    tickloom(f"update --lake {lake.root}")
    assert_matches_sql(lake.gold.read(), landing.TOPIC_TO_GOLD_SQL, data_dir)
    assert "source_files" in tickloom(f"compact --lake {lake.root}")


def test_incremental_commands_match_full_rebuild_row_counts(
    tickloom, spark, lake, data_dir
):
    topic_batches = replay_in_arrival_order(
        spark, Archive(spark, data_dir).topic(), lake.path("topic")
    )
    rebuild_commands = ["bronze", "silver", "gold", "means"]
    incremental_commands = [
        "bronze --new-files",
        *[f"{layer} --since 2024-01-01" for layer in ("means", "gold", "silver")],
    ]
    for topic, commands in zip(topic_batches, [rebuild_commands, incremental_commands]):
        for command in [f"land --topic {topic.path} --drain", *commands]:
            tickloom(f"{command} --lake {lake.root}")
    counts = [table.read().count() for table in (lake.bronze, lake.silver, lake.gold)]
    tickloom(f"audit --lake {lake.root}")
    assert [
        table.read().count() for table in (lake.bronze, lake.silver, lake.gold)
    ] == counts


def test_message_commands(tickloom, spark, lake, data_dir):
    tickloom(f"publish {data_dir}/api_responses.parquet --topic {lake.path('fresh')}")
    tickloom(f"quarantine --lake {lake.root} --topic {data_dir}/topic_messages.parquet")
    lake.bronze.overwrite(Archive(spark, data_dir).bronze())
    tickloom(f"republish --lake {lake.root} --topic {lake.path('again')}")
    assert all(
        spark.read.parquet(lake.path(name)).count()
        for name in ("fresh", "quarantine", "again")
    )


def test_streaming_commands(tickloom, spark, lake, data_dir):
    stream_args = (
        f"--lake {lake.root} --topic {data_dir}/topic_messages.parquet --drain"
    )
    tickloom(f"monitor {stream_args} --watch-list {data_dir}/watch_list.parquet")
    assert_matches_sql(
        spark.read.parquet(lake.path("monitor_cards")),
        live.LIVE_MONITOR_CARDS_SQL,
        data_dir,
    )
    tickloom(f"stream latest-prices {stream_args}")
    assert_matches_sql(
        spark.read.parquet(lake.path("latest_prices")),
        live.STREAM_LATEST_PRICE_SQL,
        data_dir,
    )
    tickloom(f"close-days {stream_args} --disorder-minutes 0")
    tickloom(f"alerts {stream_args}")
    for table, sql in (
        ("closed_days", live.STREAM_DAILY_CLOSE_SQL),
        ("price_alerts", live.STREAM_PRICE_ALERTS_SQL),
    ):
        assert_matches_sql(
            spark.read.parquet(lake.path(table)).drop("batch_id"), sql, data_dir
        )

    tickloom(f"query silver_to_gold {data_dir} --output {lake.gold.path}")
    tickloom(f"fit --lake {lake.root} --asset {LEAD_NAME} --trees 5")
    tickloom(f"stream-forecast {stream_args} --asset {LEAD_NAME}")
    assert collect_sorted_tuples(spark.read.parquet(lake.path("live_forecasts")))
    with pytest.raises(SystemExit, match="too little history"):
        tickloom(f"fit --lake {lake.root} --asset Unknown")


def test_query_command_writes_output(tickloom, spark, data_dir, tmp_path):
    tickloom(f"query hourly_mean {data_dir} --output {tmp_path}/means")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/means"), hourly.HOURLY_MEAN_SQL, data_dir
    )
