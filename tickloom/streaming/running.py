"""Base classes, triggers and query lifecycle helpers for streaming jobs."""

import time
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tickloom.plans.lake import Lake
from tickloom.schemas import LONG, build_schema
from tickloom.sources.locations import Location
from tickloom.sources.tables import Table


@dataclass(frozen=True)
class Trigger:
    """Runs a micro-batch every ``interval`` until stopped or, if unset, processes all available data and stops.

    If ``just_one`` is set, :func:`await_all` stops the query once it has committed a batch.
    """

    interval: str | None
    just_one: bool = False

    def start(self, writer: DataStreamWriter, checkpoint_path: str) -> StreamingQuery:
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger_options)
            .start()
        )


LIVE = Trigger("30 seconds")
AVAILABLE_NOW = Trigger(None)
ONE_BATCH = Trigger("1 day", just_one=True)


@dataclass(frozen=True)
class StreamJob(ABC):
    """A job that consumes the topic. Its tables and checkpoints share one lake, so they are kept or lost together."""

    lake: Lake

    @abstractmethod
    def start(
        self, messages: DataFrame, trigger: Trigger = LIVE
    ) -> list[StreamingQuery]:
        """Start the job's streaming queries, resuming from their checkpoints."""

    def run(self, messages: DataFrame, trigger: Trigger = LIVE) -> None:
        """Run the job and block until its queries terminate."""
        await_all(self.start(messages, trigger), trigger)

    def require_checkpoint(self, table: Table, checkpoint_name: str) -> None:
        """Raise if the table exists without its checkpoint. Used by jobs that cannot safely reprocess the topic."""
        if (
            table.exists()
            and not Location(
                self.lake.spark, self.lake.checkpoint(checkpoint_name)
            ).exists()
        ):
            raise FileNotFoundError(
                f"{table.path} has lost its checkpoint; restore that or start in a new lake"
            )


class TableJob(StreamJob):
    """A job that applies every micro-batch to stored tables. Its checkpoint is called ``name``."""

    name: str

    def start(
        self, messages: DataFrame, trigger: Trigger = LIVE
    ) -> list[StreamingQuery]:
        writer = (
            self.prepare(messages)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
        )
        return [trigger.start(writer, self.lake.checkpoint(self.name))]

    def prepare(self, messages: DataFrame) -> DataFrame:
        """Return the stream whose new or updated rows go to :meth:`apply`. Override to aggregate the messages first."""
        return messages

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, because the last batch may be replayed after a restart."""


class StatefulJob(TableJob):
    """A job that writes append-only results and persists a small ``state`` table between batches.

    Results are partitioned by batch ID, and the state is written last, tagged with that ID. A replayed batch
    therefore either overwrites the same partitions or is skipped if its state has already been committed.
    """

    @property
    @abstractmethod
    def state(self) -> Table:
        """The state table, which must have a ``batch_id`` column."""

    @abstractmethod
    def advance(
        self,
        batch_df: DataFrame,
        state_df: DataFrame,
        write: Callable[[Table, DataFrame], None],
    ) -> None:
        """Process one micro-batch, calling ``write`` for each result table and then, last, for the state table."""

    def results(self, name: str, schema: StructType) -> Table:
        return self.lake.table(
            name, build_schema(schema, batch_id=LONG), partition_by="batch_id"
        )

    def start(
        self, messages: DataFrame, trigger: Trigger = LIVE
    ) -> list[StreamingQuery]:
        self.require_checkpoint(self.state, self.name)
        return super().start(messages, trigger)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        state_df = self.state.read_for_update()
        batch_id_col = lit(batch_id).cast("long")
        if state_df.filter(col("batch_id") == batch_id_col).isEmpty():
            self.advance(
                batch_df,
                state_df,
                lambda table, df: table.replace(
                    df.withColumn("batch_id", batch_id_col)
                ),
            )


def await_all(queries: list[StreamingQuery], trigger: Trigger) -> None:
    """Wait for all queries to terminate. If one fails or the wait is interrupted, stop the remaining queries."""

    def is_done(query: StreamingQuery) -> bool:
        if not (trigger.just_one and query.isActive):
            return query.awaitTermination(timeout=1)
        time.sleep(0.02)
        return query.lastProgress is not None or query.status["message"].startswith(
            "Waiting"
        )

    try:
        pending_queries = queries
        while pending_queries:
            pending_queries = [query for query in pending_queries if not is_done(query)]
    finally:
        for query in queries:
            query.stop()
