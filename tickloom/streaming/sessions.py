"""Sessionization of each asset's feed into periods of activity."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import HOUR
from tickloom.operators.sessions import merge_spans, build_tick_spans
from tickloom.operators.snapshots import decode_valid_ticks
from tickloom.schemas import TIMESTAMP, LONG, STRING, build_schema
from tickloom.sources.scratch import cached
from tickloom.sources.tables import Table
from tickloom.streaming.running import LIVE, TableJob, Trigger

_SPAN_SCHEMA = build_schema(
    id=STRING,
    hour=LONG,
    first_tick=TIMESTAMP,
    last_tick=TIMESTAMP,
    ticks=LONG,
    batch_id=LONG,
)


@dataclass(frozen=True)
class FeedSessions(TableJob):
    """Groups each asset's ticks into sessions with a maximum gap of ``silence`` microseconds.

    A late tick may merge two sessions. Stored sessions are split at hour boundaries, so a batch rewrites only the
    affected hourly partitions even when a session spans months. :meth:`read` merges the parts.
    """

    name = "feed_sessions"

    silence: int = HOUR

    @property
    def table(self) -> Table:
        return self.lake.table(self.name, _SPAN_SCHEMA, partition_by="hour")

    def start(
        self, messages: DataFrame, trigger: Trigger = LIVE
    ) -> list[StreamingQuery]:
        self.require_checkpoint(self.table, self.name)
        return super().start(messages, trigger)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the sessions. Rows store the last applied batch ID to avoid double counting on replay."""
        with cached(
            build_tick_spans(decode_valid_ticks(batch_df), self.silence)
        ) as new_spans:
            spans = self.table.read_for_update(like=new_spans).unionByName(
                new_spans, allowMissingColumns=True
            )
            already_counted = (
                F.max("batch_id")
                .over(Window.partitionBy("id", "hour"))
                .eqNullSafe(batch_id)
            )
            spans_to_merge = spans.withColumn("counted", already_counted).filter(
                isnotnull("batch_id") | ~col("counted")
            )
            sessions = merge_spans(spans_to_merge, ["id", "hour"], self.silence)
            self.table.replace(
                sessions.withColumn("batch_id", lit(batch_id).cast("long"))
            )

    def read(self) -> DataFrame:
        """Return all sessions, including those that are still open."""
        return merge_spans(self.table.read_or_empty(), ["id"], self.silence)
