"""Scheduled job that incrementally updates a whole lake from the raw files landed since its last run."""

from tickloom.plans import incremental
from tickloom.plans.lake import Lake
from tickloom.schemas import LONG, build_schema
from tickloom.sources.raw import RawFolder
from tickloom.sources.tables import create_local_dataframe

# High watermark: the load time, in microseconds, up to which bronze has been fully propagated downstream.
_PROGRESS_SCHEMA = build_schema(passed_on=LONG)


def update_lake(lake: Lake, raw: RawFolder | None = None) -> int:
    """Loads newly committed files from ``raw`` (default: the lake's raw folder) and propagates their ticks downstream.

    Affected gold partitions and hourly means are recomputed from silver, so both stay consistent with it.
    Every step is idempotent and the watermark is written last, so a rerun completes a run interrupted at any point.
    Unlike in a rebuild, an existing tick is never replaced by a duplicate record. Returns the number of files loaded.
    """
    file_count = incremental.load_new_files(raw or lake.raw, lake.bronze)
    progress = lake.table("update_progress", _PROGRESS_SCHEMA)
    (watermark,) = progress.read_for_update().first() or [None]
    last_load_time = incremental.get_last_load_time(lake.bronze)
    if last_load_time != watermark:
        new_rows = incremental.read_loaded_after(lake.bronze, watermark)
        hours = incremental.collect_tick_hours(new_rows)
        incremental.apply_changes(
            lake.silver, incremental.stage_silver_changes(new_rows, hours, lake.silver)
        )
        incremental.recompute_gold(hours, lake.silver, lake.gold)
        incremental.recompute_hourly_means(hours, lake.silver, lake.hourly_means)
        progress.overwrite(
            create_local_dataframe(lake.spark, [[last_load_time]], _PROGRESS_SCHEMA)
        )
    return file_count
