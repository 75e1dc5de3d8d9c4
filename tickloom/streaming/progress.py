"""Progress logging for streaming queries."""

import json
import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit
from pyspark.sql.streaming import StreamingQueryListener

from tickloom.schemas import LONG, STRING, build_schema
from tickloom.sources.locations import Location

log = logging.getLogger(__name__)

EVENT_SCHEMA = build_schema(
    event=STRING,
    stream_id=STRING,
    run_id=STRING,
    batch_id=LONG,
    messages=LONG,
    duration_ms=LONG,
    error=STRING,
)

_STOP_TIMEOUT_SECONDS = 60


class ProgressLogger(StreamingQueryListener):
    """Logs start, stop and non-empty batch events for the streaming query called ``name``.

    If ``folder`` is set, each event is also written there as a JSON file for :func:`read_events`.
    """

    def __init__(self, name: str, folder: Location | None = None):
        self.name = name
        self.folder = folder
        self.run_id = None
        self.stopped = threading.Event()

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self.run_id = event.runId
            self._record("start", event.id)

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.runId == self.run_id and progress.numInputRows:
            duration_ms = progress.durationMs["triggerExecution"]
            self._record(
                "batch",
                progress.id,
                batch_id=progress.batchId,
                messages=progress.numInputRows,
                duration_ms=duration_ms,
            )

    def onQueryTerminated(self, event) -> None:
        if event.runId == self.run_id:
            try:
                self._record("stop", event.id, error=event.exception)
            finally:
                self.stopped.set()

    def _record(self, event_type: str, stream_id, **details) -> None:
        line = json.dumps(
            {
                "event": event_type,
                "stream_id": str(stream_id),
                "run_id": str(self.run_id),
                **details,
            }
        )
        log.info("%s: %s", self.name, line)
        if self.folder:
            (
                self.folder
                / f"{self.run_id}-{details.get('batch_id', event_type)}.json"
            ).write_text(line + "\n")


@contextmanager
def progress_logged(
    spark: SparkSession, name: str, folder: str | None = None
) -> Iterator[None]:
    """Log progress for the query called ``name``, which must start and terminate within the block.

    Spark delivers listener events asynchronously, so exiting the block waits for the stop event to be recorded.
    """
    listener = ProgressLogger(name, Location(spark, folder) if folder else None)
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        if listener.run_id and not listener.stopped.wait(_STOP_TIMEOUT_SECONDS):
            log.warning("%s: no stop was reported", name)
        spark.streams.removeListener(listener)


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read the events logged to a progress folder."""
    return spark.read.json(folder, EVENT_SCHEMA)


def summarise_events(events: DataFrame) -> DataFrame:
    """Return one row with the counts of starts, stops, non-empty batches and input messages."""
    event_type = col("event")
    return events.agg(
        count_if(event_type == "start").alias("starts"),
        count_if(event_type == "stop").alias("stops"),
        count_if(event_type == "batch").alias("batches"),
        coalesce(F.sum("messages"), lit(0)).alias("messages"),
    )
