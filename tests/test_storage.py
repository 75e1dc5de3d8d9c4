"""Tests for table storage, scratch space and the raw folder."""

import os
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when

from tests.compare import data_files, collect_sorted_tuples
from tests.failures import stopped_at
from tickloom.schemas import INT, LANDED_LINE_SCHEMA, STRING, build_schema
from tickloom.sources.archive import Archive
from tickloom.sources.archived_files import ArchivedFolder
from tickloom.sources.locations import Location
from tickloom.sources.raw import RawFolder
from tickloom.sources.scratch import (
    materialized,
    create_scratch_folder,
    get_shared_folder,
)
from tickloom.sources.tables import Table, create_local_dataframe

SCHEMA = build_schema(part=INT, key=STRING, value=INT)


@pytest.fixture(
    params=[("parquet", None), ("parquet", "part"), ("orc", "part")], ids=str
)
def table(request, spark, tmp_path):
    file_format, partition_by = request.param
    return Table(spark, str(tmp_path / "a table"), SCHEMA, partition_by, file_format)


def rows(table, *values):
    return create_local_dataframe(table.spark, values, SCHEMA)


def test_overwrite_replaces_rows_and_schema(spark, table):
    spark.range(3).write.format(table.format).save(table.path)
    table.overwrite(rows(table, (1, "a", 1), (2, "b", 2)))
    table.overwrite(rows(table, (None, "c", 3)))
    assert collect_sorted_tuples(table.read()) == [(None, "c", 3)]
    assert set(spark.read.format(table.format).load(table.path).columns) == set(
        SCHEMA.names
    )


def test_append_preserves_existing_files(table):
    table.append(rows(table, (1, "a", 1)))
    files_before = data_files(table.path)
    table.append(rows(table, (1, "a", 1), (None, "b", 2)))
    assert collect_sorted_tuples(table.read()) == [
        (None, "b", 2),
        (1, "a", 1),
        (1, "a", 1),
    ]
    assert files_before < data_files(table.path)


def test_upsert_matches_null_keys_and_cleans_up_staging_files(table):
    table.upsert(
        rows(table, (1, "a", 1), (1, None, 2), (None, "b", 3), (2, "c", 4)), ["key"]
    )
    table.upsert(rows(table, (1, None, 5), (None, "b", 6), (3, "d", 7)), ["key"])
    assert collect_sorted_tuples(table.read(), "key", "value") == [
        (None, 5),
        ("a", 1),
        ("b", 6),
        ("c", 4),
        ("d", 7),
    ]
    assert not data_files(f"{table.path}.staging")


@pytest.mark.parametrize("change", [Table.overwrite, Table.replace, Table.append])
def test_failed_write_leaves_table_unchanged(spark, table, change):
    table.overwrite(rows(table, (1, "a", 1)))
    failing_expr = when(col("id") < 2, 2).otherwise(raise_error("no good"))
    with pytest.raises(SparkRuntimeException):
        change(
            table,
            spark.range(0, 3, 1, 3).withColumns(
                {"part": lit(1), "key": lit("b"), "value": failing_expr}
            ),
        )
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(table.read_for_update())
        == [(1, "a", 1)]
    )


@pytest.mark.parametrize("call", [1, 2, 3])
def test_read_for_update_completes_interrupted_overwrite(table, call):
    table.overwrite(rows(table, (1, "a", 1), (3, "b", 2)))
    with stopped_at(Location, "rename", call):
        table.overwrite(rows(table, (1, "b", 3), (2, "c", 4)))
    assert collect_sorted_tuples(table.read_for_update()) == [(1, "b", 3), (2, "c", 4)]


def test_read_for_update_recovers_partition_after_interrupted_swap(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), SCHEMA, "part")
    table.overwrite(rows(table, (1, "a", 1), (2, "b", 2), (3, "c", 3)))
    updates_df = rows(table, (1, "a", 4), (2, "b", 5))
    with stopped_at(Table, "_overwrite"):
        table.replace(updates_df)
    # Simulate Spark crashing after deleting the first old partition but before moving its replacement into place.
    updates_df.write.partitionBy("part").parquet(f"{table.path}/.spark-staging-1")
    shutil.rmtree(f"{table.path}/part=1")
    assert collect_sorted_tuples(table.read_for_update(), "value") == [(3,), (4,), (5,)]

    table.upsert(rows(table, (1, "a", 6)), ["key"])
    assert collect_sorted_tuples(table.read_for_update(), "value") == [(3,), (5,), (6,)]


def test_partitions_are_replaced_by_a_single_write(spark, tmp_path, monkeypatch):
    table = Table(spark, str(tmp_path / "table"), SCHEMA, "part")
    write_calls = []
    original_writer = Table._writer
    table.overwrite(rows(table, (1, "a", 1)))
    monkeypatch.setattr(
        Table, "_writer", lambda *args: write_calls.append(1) or original_writer(*args)
    )
    table.replace(table.read().withColumn("value", lit(2)))
    assert len(write_calls) == 1 and collect_sorted_tuples(table.read()) == [
        (1, "a", 2)
    ]


def test_read_for_update_completes_interrupted_append(table):
    table.append(rows(table, (1, "old", 0)))
    with stopped_at(Location, "rename", call=2):
        table.append(rows(table, (1, "a", 1), (2, "b", 2), (3, "c", 3)))
    assert table.read().count() < 4
    assert collect_sorted_tuples(table.read_for_update(), "key") == [
        ("a",),
        ("b",),
        ("c",),
        ("old",),
    ]


def test_missing_table_raises_on_read_but_not_read_or_empty(table):
    assert table.read_or_empty().count() == 0
    with pytest.raises(AnalysisException):
        table.read()


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    assert create_scratch_folder(spark).startswith(
        f"file:{spark.conf.get('spark.checkpoint.dir')}/"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_materialized_cleans_up_on_context_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with materialized(spark.range(3)) as materialized_df:
        assert materialized_df.count() == 3
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_restore_preserves_archived_file_names_and_lines(spark, odd_dir):
    archive = Archive(spark, odd_dir)
    restored_df = archive.raw_folder().restore().lines()
    assert collect_sorted_tuples(
        restored_df, "file_name", "line"
    ) == collect_sorted_tuples(archive.landed_lines(), "file_name", "line")


@pytest.mark.parametrize(
    "shared", [None, "viewfs://store/data"], ids=["file", "viewfs"]
)
def test_restores_only_matching_files_on_each_file_system(spark, tmp_path, shared):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", shared or str(tmp_path))
    # The malformed lines are synthetic test data.
    long_name = "星" * 300 + ".json"
    lines = [
        (long_name, 2, '{"id":"b"} x'),
        (long_name, 1, '\ufeff{"id":"a"}'),
        ("c.json.tmp", 1, '{"id":"c"}'),
    ]
    restored_folder = ArchivedFolder(
        create_local_dataframe(session, lines, LANDED_LINE_SCHEMA), "*.json"
    ).restore()
    assert restored_folder.path.startswith(shared or "file:")
    assert collect_sorted_tuples(restored_folder.rows(), "id", "file_name") == [
        ("a", long_name)
    ]
    assert (
        len((Location(session, restored_folder.path) / "restored").names("key=*")) == 1
    )


def test_commit_log_and_glob_reads_parse_lines_identically(spark, tmp_path):
    raw_folder = RawFolder(spark, str(tmp_path / "raw"))
    # The malformed line is synthetic test data.
    create_local_dataframe(
        spark, [['{"id":"b"} x'], ['{"id":1.50}']], "value string"
    ).write.text(f"{tmp_path}/lines")
    writer = spark.readStream.text(f"{tmp_path}/lines").writeStream.trigger(
        availableNow=True
    )
    writer.start(
        raw_folder.path, "text", checkpointLocation=f"{tmp_path}/checkpoint"
    ).awaitTermination()
    assert (
        collect_sorted_tuples(raw_folder.rows(), "id")
        == collect_sorted_tuples(
            RawFolder(spark, raw_folder.path, "*.txt").rows(), "id"
        )
        == [("1.50",)]
    )


def test_reading_selected_files_skips_older_files(spark, tmp_path):
    for name in ("it's.json", "other.json", "old.json.gz"):
        (tmp_path / name).write_text(f"{name}\n")
    # This file is not valid gzip despite its extension, so opening it would fail.
    os.utime(tmp_path / "old.json.gz", (0, 0))
    selected_files_df = create_local_dataframe(
        spark, [["it's.json"]], "file_name string"
    )
    assert collect_sorted_tuples(
        RawFolder(spark, str(tmp_path), "*").lines_of(selected_files_df), "line"
    ) == [("it's.json",)]


def test_folder_without_commit_log_requires_glob_pattern(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        RawFolder(spark, str(tmp_path)).lines()
