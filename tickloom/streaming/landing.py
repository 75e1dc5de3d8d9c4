"""Landing job: ingest every tick from the topic into the raw folder with exactly-once semantics."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.layers import with_load_timestamp
from tickloom.operators.snapshots import decode_messages
from tickloom.plans.lake import Lake
from tickloom.plans.rebuild import LayerCounts, rebuild_layers
from tickloom.schemas import RAW_SCHEMA
from tickloom.sources.locations import Location
from tickloom.sources.raw import RawFolder
from tickloom.sources.topics import Topic
from tickloom.streaming.progress import progress_logged
from tickloom.streaming.recovery import (
    exclude_landed_messages,
    get_section_checkpoint,
    find_resume_section,
)
from tickloom.streaming.running import AVAILABLE_NOW, LIVE, Trigger, await_all

log = logging.getLogger(__name__)


def build_landing_rows(messages: DataFrame) -> DataFrame:
    """Decode ticks with their message metadata and micro-batch timestamp. No ticks are dropped or buffered."""
    return with_load_timestamp(decode_messages(messages), "ingested_at").select(
        RAW_SCHEMA.names
    )


def start_landing(
    topic: Topic, raw: RawFolder, checkpoint: str, trigger: Trigger = LIVE
) -> StreamingQuery:
    """Start or resume the landing query, even if its checkpoint was lost or restored from an older backup."""
    checkpoint_root = Location(raw.spark, checkpoint)
    section = find_resume_section(raw, checkpoint_root)
    section_checkpoint = get_section_checkpoint(checkpoint_root, section)
    messages = topic.stream(raw.spark)
    if section:
        log.warning(
            "%s holds data from an earlier checkpoint; landing what it lacks as section %d",
            raw.path,
            section,
        )
        messages = exclude_landed_messages(
            messages, raw, section, section_checkpoint / "landed", topic.in_offset_order
        )
    writer = (
        build_landing_rows(messages)
        .writeStream.queryName(_stream_name(raw))
        .format("json")
    )
    return trigger.start(
        writer.options(path=raw.section(section).path, timeZone="UTC"),
        section_checkpoint.path,
    )


def run_landing(
    topic: Topic,
    raw: RawFolder,
    checkpoint: str,
    trigger: Trigger = LIVE,
    progress: str | None = None,
) -> None:
    """Run the landing query until it terminates. Progress is logged, and saved to the ``progress`` directory if set."""
    with progress_logged(raw.spark, _stream_name(raw), progress):
        await_all([start_landing(topic, raw, checkpoint, trigger)], trigger)


def land_and_rebuild(topic: Topic, lake: Lake) -> LayerCounts:
    """Ingest all available messages, then rebuild bronze, silver and gold from the committed raw files."""
    run_landing(topic, lake.raw, lake.checkpoint("landing"), AVAILABLE_NOW)
    return rebuild_layers(lake)


def _stream_name(raw: RawFolder) -> str:
    return f"landing in {raw.path}"
