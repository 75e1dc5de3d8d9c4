"""Recovery for a landing job whose checkpoint is out of sync with its raw folder.

A new checkpoint restarts batch IDs at zero, and Spark's file sink silently skips any batch ID it has already
committed. After losing its checkpoint, the job therefore writes to a new section of the raw folder, replays the
topic from the earliest offset, and filters out the messages already stored in earlier sections.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickloom.operators.offsets import bitmap_contains, build_offset_bitmaps
from tickloom.sources.locations import Location
from tickloom.sources.raw import RawFolder


def get_section_checkpoint(checkpoint: Location, section: int) -> Location:
    return checkpoint / f"section-{section}"


def find_resume_section(raw_folder: RawFolder, checkpoint: Location) -> int:
    """Return the raw folder's last section if the checkpoint is in sync with it, otherwise the next unused section.

    A batch is written to the offset log before the sink commits it, so the checkpoint may be one batch ahead.
    """
    section = raw_folder.last_section()
    while True:
        planned_batch_id = _get_last_batch_id(
            get_section_checkpoint(checkpoint, section) / "offsets"
        )
        if planned_batch_id - _get_last_batch_id(raw_folder.commit_log(section)) in (
            0,
            1,
        ):
            return section
        section += 1


def exclude_landed_messages(
    messages: DataFrame,
    raw_folder: RawFolder,
    section: int,
    summary_dir: Location,
    in_offset_order: bool,
) -> DataFrame:
    """Filter out messages that already have a row in the sections before ``section``.

    Those sections are scanned once and an offset summary is persisted to ``summary_dir``. If the topic is read in
    offset order, the summary is the maximum offset per partition. Otherwise it is a bitmap with one bit per offset.
    """
    landed_rows = raw_folder.rows_before(section)
    offset = col("offset")
    if in_offset_order:
        summary = landed_rows.groupBy("topic", "partition").agg(
            F.max(offset).alias("highest")
        )
        is_landed = offset <= col("highest")
    else:
        summary = build_offset_bitmaps(landed_rows)
        is_landed = bitmap_contains(offset)

    if not (summary_dir / "_SUCCESS").exists():
        summary.write.mode("overwrite").parquet(summary_dir.path)
    stored_summary = raw_folder.spark.read.schema(summary.schema).parquet(
        summary_dir.path
    )
    same_partition = (messages["topic"] == stored_summary["topic"]) & (
        messages["partition"] == stored_summary["partition"]
    )
    return messages.join(stored_summary, same_partition & is_landed, "left_anti")


def _get_last_batch_id(log_dir: Location) -> int:
    """Return the highest batch ID in a Spark metadata log directory, or -1 if there is none."""
    batch_ids = (name.removesuffix(".compact") for name in log_dir.names())
    return max(
        (int(batch_id) for batch_id in batch_ids if batch_id.isdigit()), default=-1
    )
