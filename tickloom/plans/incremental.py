"""Incremental table updates whose cost scales with the new data and the days it affects."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    substring_index,
    timestamp_micros,
    unix_micros,
)

from tickloom.functions.expressions import null_safe_isin
from tickloom.functions.times import (
    epoch_hour,
    label_to_date,
    label_to_epoch_hour,
    utc_date,
)
from tickloom.operators.hourly import (
    compute_hourly_means_from_silver,
    compute_hourly_mean_updates,
)
from tickloom.operators.layers import (
    UPDATED,
    join_on_tick_key,
    compute_silver_changes,
    with_load_timestamp,
    to_bronze,
    to_gold,
    find_new_ticks,
    with_parsed_timestamp,
)
from tickloom.operators.selection import (
    Hours,
    build_hour_pruning_filter,
    hours_to_epoch_days,
)
from tickloom.plans.rebuild import RowCountError
from tickloom.schemas import TIMESTAMP, STRING, build_schema
from tickloom.sources.archived_files import ArchivedFolder
from tickloom.sources.raw import RawFolder, parse_raw_rows
from tickloom.sources.scratch import materialize, materialized
from tickloom.sources.tables import Table, create_local_dataframe, occurs_in

log = logging.getLogger(__name__)

_LOADED_FILE_SCHEMA = build_schema(file_name=STRING, loaded_at=TIMESTAMP)


def load_new_files(
    raw: RawFolder | ArchivedFolder,
    bronze: Table,
    commits: DataFrame | None = None,
    clock: datetime | None = None,
) -> int:
    """Appends committed raw files that are not yet in a lake's bronze table, and returns the number of files loaded.

    Committed files come from the ``file_name`` column of ``commits``, or from the raw folder by default. A small
    manifest table tracks loaded files, so a run with no new files opens no raw or bronze files. Files missing from the
    manifest are checked against the bronze rows loaded after its latest entry. Each file is therefore loaded exactly
    once, even after a failure between the two writes or a rebuild from the same folder.
    """
    manifest = _get_loaded_files_table(bronze)
    clock = clock or datetime.now(UTC)
    file_names = (raw.files() if commits is None else commits).select("file_name")
    bronze.recover()
    if bronze.exists():
        file_names = file_names.join(
            manifest.read_for_update(), "file_name", "left_anti"
        )
    with materialized(file_names) as candidate_files:
        if candidate_files.isEmpty():
            return 0
        lineage = (
            read_loaded_after(bronze, get_last_load_time(bronze))
            .select(substring_index("origin_file", "/", -1))
            .distinct()
        )
        loaded_files = materialize(lineage.toDF("file_name"))
        new_files = materialize(
            candidate_files.join(loaded_files, "file_name", "left_anti")
        )
        bronze.append(
            to_bronze(
                parse_raw_rows(raw.lines_of(new_files), keep=["origin_file"]), clock
            )
        )
        manifest.append(
            with_load_timestamp(new_files.union(loaded_files), "loaded_at", clock)
        )
    file_count = new_files.count()
    log.info("loaded %d files into %s", file_count, bronze.path)
    return file_count


def get_last_load_time(bronze: Table) -> int | None:
    """Returns the last time :func:`load_new_files` recorded new files, in microseconds since the epoch."""
    return (
        _get_loaded_files_table(bronze)
        .read_for_update()
        .agg(unix_micros(F.max("loaded_at")))
        .first()[0]
    )


def read_loaded_after(bronze: Table, watermark_micros: int | None) -> DataFrame:
    """Reads a lake's bronze rows loaded after the watermark, or all rows if it is None. Prunes earlier partitions."""
    watermark = timestamp_micros(lit(watermark_micros).cast("long"))
    is_after_watermark = (col("load_date") >= utc_date(watermark)) & (
        col("processed_to_bronze") > watermark
    )
    return bronze.read_or_empty(
        None if watermark_micros is None else is_after_watermark
    )


def collect_tick_hours(bronze: DataFrame) -> Hours:
    """Collects the distinct tick hours in bronze in one scan. The result is small, as the time range bounds it."""
    return {
        hour
        for (hour,) in with_parsed_timestamp(bronze)
        .select(epoch_hour("last_updated"))
        .distinct()
        .collect()
    }


def merge_into_silver(
    bronze: DataFrame, silver: Table, clock: datetime | None = None
) -> DataFrame:
    """Inserts new ticks into silver and fills in its missing prices. Returns the changed rows with their ``action``."""
    changes = stage_silver_changes(bronze, collect_tick_hours(bronze), silver, clock)
    apply_changes(silver, changes)
    return changes


def stage_silver_changes(
    bronze: DataFrame, hours: Hours, silver: Table, clock: datetime | None = None
) -> DataFrame:
    """Materializes the rows that a merge would write, since they cannot be recomputed once the merge has started."""
    return materialize(
        compute_silver_changes(
            bronze,
            silver.read_for_update().filter(build_hour_pruning_filter(hours)),
            clock,
        )
    )


def apply_changes(silver: Table, changes: DataFrame) -> None:
    """Writes staged inserts and updates to a silver table. Only partitions that contain an update are rewritten."""
    updates = changes.filter(col("action") == UPDATED)
    if updates.isEmpty():
        silver.append(changes)
        return
    in_updated_partition = occurs_in(silver.partition.value, updates)
    silver.append(changes.filter(~in_updated_partition))
    unchanged_rows = join_on_tick_key(
        silver.read_for_update(like=updates), updates, "left_anti"
    )
    silver.replace(
        unchanged_rows.unionByName(changes.filter(in_updated_partition).drop("action"))
    )


def append_to_gold(bronze: DataFrame, silver: DataFrame, gold: Table) -> None:
    """Appends the bronze ticks that are not in ``silver``, which must contain exactly the ticks already in gold.

    Gold has one row per tick but no key to deduplicate on, so :class:`RowCountError` is raised if its row count differs
    from that of ``silver``. This prevents a rerun from appending duplicates.
    """
    gold_count = gold.read_for_update().count()
    silver_count = silver.count()
    if gold_count != silver_count:
        raise RowCountError(
            f"gold has {gold_count} rows and silver {silver_count}; merge silver or rebuild gold first"
        )
    gold.append(
        to_gold(find_new_ticks(bronze, _prune_to_affected_hours(bronze, silver)))
    )


def rebuild_hourly_means(silver: DataFrame, means: Table) -> None:
    """Overwrites the hourly means table."""
    means.overwrite(_with_day(compute_hourly_means_from_silver(silver)))


def refresh_hourly_means(
    bronze: DataFrame, silver: DataFrame, means: Table
) -> DataFrame:
    """Upserts the means of hours with bronze ticks that are not in ``silver``. Returns their old and new values.

    Idempotent, because the means are recomputed from ticks rather than accumulated onto the stored values.
    """
    existing_ticks = _prune_to_affected_hours(bronze, silver)
    updates = materialize(
        compute_hourly_mean_updates(
            existing_ticks, find_new_ticks(bronze, existing_ticks)
        )
    )
    means.upsert(_with_day(updates), ["name", "date_hour_ref"])
    return updates


def recompute_gold(hours: Hours, silver: Table, gold: Table) -> None:
    """Overwrites the daily gold partitions that contain ``hours`` with rows recomputed from ``silver``."""
    gold.replace(to_gold(_read_day_partitions(hours, silver)))


def recompute_hourly_means(hours: Hours, silver: Table, means: Table) -> None:
    """Replaces the means for ``hours`` with values recomputed from ``silver``."""
    recomputed = compute_hourly_means_from_silver(
        _read_day_partitions(hours, silver).filter(build_hour_pruning_filter(hours))
    )
    is_affected = null_safe_isin(label_to_epoch_hour("date_hour_ref"), hours)
    means.replace(
        _with_day(recomputed.filter(is_affected)).unionByName(
            _read_day_partitions(hours, means).filter(~is_affected)
        )
    )


def _get_loaded_files_table(bronze: Table) -> Table:
    return Table(
        bronze.spark,
        f"{bronze.path.rstrip('/')}_files",
        _LOADED_FILE_SCHEMA,
        format=bronze.format,
    )


def _with_day(means: DataFrame) -> DataFrame:
    """Adds the ``day`` partition column to the hourly means."""
    return means.withColumn("day", label_to_date("date_hour_ref"))


def _prune_to_affected_hours(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Filters silver to a superset of the hours present in bronze. The scan prunes partitions and row groups."""
    return silver.filter(build_hour_pruning_filter(collect_tick_hours(bronze)))


def _read_day_partitions(hours: Hours, table: Table) -> DataFrame:
    """Reads the partitions that contain ``hours`` from a table partitioned by day."""
    days = create_local_dataframe(
        table.spark, [[day] for day in hours_to_epoch_days(hours)], "day int"
    )
    return table.read_for_update(
        like=days.select(date_from_unix_date("day").alias(table.partition.name))
    )
