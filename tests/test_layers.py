"""Tests for full rebuilds and incremental updates of the lake layers. The malformed raw lines are synthetic."""

import json
import re
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import LOADED_AT, bronze, to_iso_string, silver, make_tick
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    data_files,
    collect_sorted_tuples,
)
from tests.failures import stopped_at
from tests.reads import cached_ids, with_read_counter
from tickloom.operators.hourly import compute_hourly_means_from_silver
from tickloom.operators.layers import to_gold, to_silver
from tickloom.plans import compaction, incremental, rebuild
from tickloom.plans.rebuild import LayerCounts, RowCountError
from tickloom.plans.update import update_lake
from tickloom.queries.layers import HOURLY_TICK_COUNTS_SQL, lake_update
from tickloom.schemas import RAW_SCHEMA
from tickloom.sources.archive import Archive
from tickloom.sources.locations import Location
from tickloom.sources.raw import RawFolder, parse_raw_rows
from tickloom.sources.tables import Table, create_local_dataframe

NOW = datetime(2024, 3, 1, tzinfo=UTC)


@pytest.fixture
def raw(spark, tmp_path):
    files = {
        "1.json": [
            make_tick("a", "10:00", 1.0, ingested_at=to_iso_string("23:59")),
            make_tick(None, "10:00", 2.0),
            '{"id": "cu',
            "",
        ],
        "2.json": [
            make_tick("a", "10:00", 1.0, ingested_at=to_iso_string("03 00:00")),
            make_tick("", "11:00", None),
        ],
        "3.json": [make_tick("b", "12:00", 3.0)],
        "4.json.tmp": [make_tick("unfinished", "10:00", 4.0)],
    }
    folder = tmp_path / "raw"
    folder.mkdir()
    for name, records in files.items():
        lines = [
            json.dumps(record) if isinstance(record, dict) else record
            for record in records
        ]
        (folder / name).write_text("\n".join(lines) + "\n")
    return RawFolder(spark, str(folder), "*.json")


def test_bronze_records_source_file_and_load_time(lake, raw):
    assert rebuild.rebuild_bronze(raw.rows(), lake.bronze, NOW) == 4
    lineage = collect_sorted_tuples(
        lake.bronze.read().filter("id = 'b'"), "origin_file", "processed_to_bronze"
    )
    assert lineage == [(f"file:{raw.path}/3.json", datetime(2024, 3, 1))]


def test_silver_deduplication_keeps_first_record_per_id_and_timestamp(spark):
    bronze_df = bronze(
        spark,
        make_tick("a", "02:30", None),
        make_tick("a", "02:30", 11.0, last_updated="2024-01-01T23:30:00.000-03:00"),
        make_tick("b", "02:30", 1.0, kafka_timestamp=None),
        make_tick("b", "02:30", 12.0),
        make_tick("a", "02:30", 13.0, last_updated="bad"),
        make_tick("a", "02:30", 14.0, last_updated="worse"),
    )
    day = date(2024, 1, 2)
    expected = [
        ("a", None, None, 13.0),
        ("a", day, "02:30:00", None),
        ("b", day, "02:30:00", 12.0),
    ]
    for df in (bronze_df, bronze_df.union(bronze_df).repartition(5)):
        assert (
            collect_sorted_tuples(
                to_silver(df),
                "id",
                "last_updated_date",
                "last_updated_time",
                "current_price",
            )
            == expected
        )


def test_gold_is_sorted_by_hour_descending(spark, lake, odd_dir):
    rebuild.rebuild_gold(Archive(spark, odd_dir).silver(), lake.gold)
    files = sorted(data_files(lake.gold.path))
    hours = [
        hour or ""
        for file in files
        for hour in pq.ParquetFile(file).read()["date_hour_ref"].to_pylist()
    ]
    assert hours == sorted(hours, reverse=True) and hours[-1] == ""


def test_each_file_appended_to_gold_is_sorted_by_hour_descending(spark, lake, odd_dir):
    lake.gold.append(to_gold(Archive(spark, odd_dir).silver()))
    tables = (pq.ParquetFile(file).read() for file in data_files(lake.gold.path))
    hours_per_file = [
        table["date_hour_ref"].fill_null("").to_pylist() for table in tables
    ]
    assert any(len(set(hours)) > 1 for hours in hours_per_file)
    assert hours_per_file == [sorted(hours, reverse=True) for hours in hours_per_file]


@pytest.mark.parametrize("stage", [1, 2, 3])
def test_rebuild_after_interruption_creates_no_duplicates(lake, raw, stage):
    with stopped_at(Table, "overwrite", call=stage):
        rebuild.rebuild_layers(lake, raw.rows())
    assert rebuild.rebuild_layers(lake, raw.rows()) == LayerCounts(4, 3, 3)


def test_audited_rebuild_fails_when_stage_loses_rows(lake, raw, monkeypatch):
    assert collect_sorted_tuples(rebuild.rebuild_with_audit(lake, raw.lines())) == [
        (7, 1, 1, 1, 4, 1, 3, 3)
    ]
    monkeypatch.setattr(rebuild, "to_silver", lambda *args: to_silver(*args).limit(2))
    with pytest.raises(RowCountError):
        rebuild.rebuild_with_audit(lake, raw.lines())


@pytest.mark.parametrize(
    "stop",
    [(Table, "append", 2), (Location, "rename", 2), (Location, "rename", 5)],
    ids=str,
)
def test_each_file_is_loaded_exactly_once_after_interruption(lake, raw, stop):
    with stopped_at(*stop):
        incremental.load_new_files(raw, lake.bronze)
    incremental.load_new_files(raw, lake.bronze)
    files_before = data_files(lake.bronze.path)
    incremental.load_new_files(raw, lake.bronze)
    assert collect_sorted_tuples(lake.bronze.read(), "id") == [
        ("",),
        ("a",),
        ("a",),
        ("b",),
    ]
    assert data_files(lake.bronze.path) == files_before


def test_file_loaded_by_rebuild_before_commit_is_not_reloaded(spark, lake, raw):
    rebuild.rebuild_bronze(raw.rows(), lake.bronze)
    for name in ("1.json", "2.json"):
        assert (
            incremental.load_new_files(
                raw, lake.bronze, spark.sql(f"SELECT '{name}' AS file_name")
            )
            == 0
        )
    assert lake.bronze.read().count() == 4


@pytest.fixture
def stored(spark, lake):
    ticks = [
        ("a", "01 10:00", 1.0),
        ("a", "02 10:00", None, "Old"),
        ("a", "02 11:00", 3.0),
        ("a", "03 10:00", 4.0),
    ]
    lake.silver.overwrite(silver(spark, *ticks, ("a", None, 5.0)))
    return lake.silver


@pytest.fixture
def incoming(spark):
    return bronze(
        spark,
        make_tick("a", "02 10:00", 20.0),
        make_tick("a", "02 11:00", 30.0),
        make_tick("a", "03 10:30", 40.0),
        make_tick("a", "00:00", 50.0, last_updated="bad"),
    )


def assert_merged(table):
    loaded_at = LOADED_AT.replace(tzinfo=None)
    merged_at = NOW.replace(tzinfo=None)
    assert_rows(
        table.read().select("name", "current_price", "processed_to_silver"),
        [
            ("A", 1.0, loaded_at),
            ("A", 3.0, loaded_at),
            ("A", 4.0, loaded_at),
            ("A", 5.0, loaded_at),
            ("A", 40.0, merged_at),
            ("Old", 20.0, merged_at),
        ],
    )


def test_merge_rewrites_only_partitions_with_updated_rows(stored, incoming):
    files_before = data_files(stored.path)
    changes = incremental.merge_into_silver(incoming, stored, NOW)
    assert collect_sorted_tuples(changes, "current_price", "action") == [
        (20.0, "updated"),
        (40.0, "inserted"),
    ]
    assert {file.parent.name for file in files_before - data_files(stored.path)} == {
        "last_updated_date=2024-01-02"
    }
    assert incremental.merge_into_silver(incoming, stored).count() == 0
    assert_merged(stored)


@pytest.mark.parametrize("method", ["append", "replace", "_overwrite"])
def test_rerun_completes_interrupted_merge(stored, incoming, method):
    with stopped_at(Table, method):
        incremental.merge_into_silver(incoming, stored, NOW)
    incremental.merge_into_silver(incoming, stored, NOW)
    assert_merged(stored)


def test_merge_reads_only_affected_partitions(stored, incoming):
    for file in data_files(f"{stored.path}/last_updated_date=2024-01-01"):
        file.write_text("made unreadable for the test")
    assert incremental.merge_into_silver(incoming, stored).count() == 2


def test_time_filter_is_pushed_down_to_unpartitioned_history_scan(
    spark, odd_dir, incoming, capsys
):
    incremental._prune_to_affected_hours(
        incoming, Archive(spark, odd_dir).silver()
    ).explain("formatted")
    assert re.search(
        r"PushedFilters: .*IsNull\(last_updated.*GreaterThanOrEqual\(last_upd",
        capsys.readouterr().out,
    )


def test_append_to_gold_does_not_duplicate_ticks(lake, stored, incoming):
    rebuild.rebuild_gold(stored.read(), lake.gold)
    files_before = data_files(lake.gold.path)
    incremental.append_to_gold(incoming, stored.read(), lake.gold)
    with pytest.raises(RowCountError):
        incremental.append_to_gold(incoming, stored.read(), lake.gold)
    incremental.merge_into_silver(incoming, stored)
    incremental.append_to_gold(incoming, stored.read(), lake.gold)
    assert collect_sorted_tuples(lake.gold.read(), "current_price") == [
        (None,),
        (1.0,),
        (3.0,),
        (4.0,),
        (5.0,),
        (40.0,),
    ]
    assert files_before < data_files(lake.gold.path)


def test_hourly_means_refresh_is_idempotent_and_matches_full_recompute(
    spark, lake, stored, incoming
):
    means_table = lake.hourly_means
    incremental.rebuild_hourly_means(stored.read(), means_table)
    files_before = data_files(means_table.path)
    recomputed = collect_sorted_tuples(
        compute_hourly_means_from_silver(
            stored.read().union(silver(spark, ("a", "03 10:30", 40.0)))
        )
    )
    for _ in range(2):
        incremental.refresh_hourly_means(incoming, stored.read(), means_table)
        assert_rows(means_table.read().drop("day"), recomputed)
    assert {
        file.parent.name for file in files_before - data_files(means_table.path)
    } == {"day=2024-01-03"}


def layer_counts(lake):
    return LayerCounts(
        *(table.read().count() for table in (lake.bronze, lake.silver, lake.gold))
    )


@pytest.mark.parametrize(
    "stop",
    [("append", 1), ("append", 2), ("append", 3), ("replace", 1), ("replace", 3)],
    ids=str,
)
def test_rerun_completes_interrupted_update_after_new_files_land(lake, raw, stop):
    assert update_lake(lake, raw) == 3
    Path(raw.path, "5.json").write_text(
        f"{json.dumps(make_tick('a', '10:30', 3.0))}\n{json.dumps(make_tick('', '11:00', 7.0))}"
    )
    with stopped_at(Table, *stop):
        update_lake(lake, raw)
    Path(raw.path, "6.json").write_text(
        json.dumps(make_tick("b", "00:00", 9.0, last_updated="bad"))
    )

    update_lake(lake, raw)
    assert layer_counts(lake) == LayerCounts(7, 5, 5)
    assert collect_sorted_tuples(lake.gold.read()) == collect_sorted_tuples(
        to_gold(lake.silver.read())
    )
    assert collect_sorted_tuples(lake.gold.read(), "current_price") == [
        (1.0,),
        (3.0,),
        (3.0,),
        (7.0,),
        (9.0,),
    ]
    assert collect_sorted_tuples(lake.hourly_means.read(), "name", "avg_price") == [
        ("", 7.0),
        ("A", 2.0),
        ("B", 3.0),
        ("B", 9.0),
    ]


def test_update_without_new_files_reads_no_ticks_and_writes_nothing(lake, raw):
    Path(raw.path, "keyless.json").write_text("{}")
    assert update_lake(lake, raw) == 4
    Path(raw.path, "keyless.json").write_text(
        json.dumps(make_tick("never read", "10:00", 1.0))
    )
    for table in (lake.bronze, lake.silver, lake.gold):
        for file in data_files(table.path):
            file.write_text("made unreadable for the test")
    files_before = data_files(lake.root)
    assert update_lake(lake, raw) == 0
    assert data_files(lake.root) == files_before


def test_update_matches_existing_ticks_at_boundaries_of_many_noncontiguous_hours(
    lake, raw
):
    def ingest_file(file_name, price, *times):
        timestamps = [
            f"{year}-12-31T{time}Z" for year in range(1960, 1980) for time in times
        ]
        ticks = [
            make_tick("c", "00:00", price, last_updated=timestamp)
            for timestamp in timestamps
        ]
        Path(raw.path, file_name).write_text("\n".join(map(json.dumps, ticks)))
        update_lake(lake, raw)

    ingest_file("5.json", 1.0, "22:59:59.999999", "23:00:00", "23:59:59.999999")
    ingest_file("6.json", 4.0, "23:00:00", "23:30:00", "23:59:59.999999")
    means = lake.hourly_means.read().filter("name = 'C'")
    assert (
        collect_sorted_tuples(means, "avg_price", "ticks")
        == [(1.0, 1)] * 20 + [(2.0, 3)] * 20
    )
    assert collect_sorted_tuples(lake.gold.read()) == collect_sorted_tuples(
        to_gold(lake.silver.read())
    )


def test_update_after_rebuild_creates_no_duplicates(lake, raw):
    update_lake(lake, raw)
    Path(raw.path, "5.json").write_text(json.dumps(make_tick("c", "10:00", 5.0)))
    counts = rebuild.rebuild_layers(lake, raw.rows())
    assert update_lake(lake, raw) == 0 and layer_counts(lake) == counts
    assert ("C", 5.0) in collect_sorted_tuples(
        lake.hourly_means.read(), "name", "avg_price"
    )


def test_lake_update_counts_every_tick_once(spark, odd_dir):
    assert_matches_sql(
        lake_update(spark, odd_dir).drop("avg_price"), HOURLY_TICK_COUNTS_SQL, odd_dir
    )


def test_compaction_preserves_rows_and_overwrites_previous_output(spark, lake, raw):
    output_path = lake.path("compacted")
    lines_before = collect_sorted_tuples(raw.lines())
    compaction.compact(raw.lines(), output_path, rows_per_file=1)
    assert len(data_files(output_path)) == 5
    daily_stats = compaction.compact(raw.lines(), output_path)
    assert len(data_files(output_path)) == 3
    assert collect_sorted_tuples(daily_stats) == [
        (None, 3, 3, 2, 2),
        (date(2024, 1, 2), 1, 1, 1, 1),
        (date(2024, 1, 3), 1, 1, 1, 1),
    ]
    assert collect_sorted_tuples(
        spark.read.json(output_path, RAW_SCHEMA), *RAW_SCHEMA.names
    ) == collect_sorted_tuples(parse_raw_rows(raw.lines()))
    assert collect_sorted_tuples(raw.lines()) == lines_before


def test_compaction_reads_each_raw_line_once_and_leaves_nothing_cached(
    spark, lake, raw
):
    read_counter = spark.sparkContext.accumulator(0)
    cached_before = cached_ids(spark)
    compaction.compact(
        with_read_counter(raw.lines(), read_counter), lake.path("compacted")
    ).collect()
    assert read_counter.value == raw.lines().count() > 0
    assert cached_ids(spark) <= cached_before


def test_compaction_keeps_duplicates_and_empty_objects_and_writes_only_raw_fields(
    spark, lake
):
    duplicate_line = json.dumps(
        make_tick("a", "10:00", 1.0, ingested_at="2024-01-02T23:30-03:00")
    )
    edge_case_lines = [
        "{}",
        '{"ingested_at": 17, "current_price": "1"}',
        '{"id": "", "ingested_at": "n/a"}',
        "null",
        "",
        None,
    ]
    lines = [
        ("1", duplicate_line),
        ("1", duplicate_line),
        ("2", duplicate_line),
        *[("2", line) for line in edge_case_lines],
        (None, "{}"),
    ]
    output_path = lake.path("compacted")
    daily_stats = compaction.compact(
        create_local_dataframe(spark, lines, "file_name string, line string"),
        output_path,
    )
    assert collect_sorted_tuples(daily_stats) == [
        (None, 1, 4, 1, 0),
        (date(2024, 1, 3), 2, 3, 3, 3),
    ]
    assert set(spark.read.json(output_path).columns) <= {
        *RAW_SCHEMA.names,
        "ingest_date",
    }


def test_compaction_of_empty_input_returns_no_rows(lake, raw):
    assert (
        collect_sorted_tuples(
            compaction.compact(raw.lines().filter("false"), lake.path("compacted"))
        )
        == []
    )


def test_compaction_fails_on_row_count_mismatch(lake, raw, monkeypatch):
    compute_stats = compaction._figures
    monkeypatch.setattr(
        compaction,
        "_figures",
        lambda source_df, written_df: compute_stats(
            source_df, written_df.filter("id = 'a'")
        ),
    )
    with pytest.raises(RowCountError):
        compaction.compact(raw.lines(), lake.path("compacted"))
