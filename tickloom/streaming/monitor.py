"""Live monitor that builds cards and charts for watched assets from the most recent ticks across the topic."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number

from tickloom.functions.prices import chart_title
from tickloom.operators.daily import compute_latest_daily_change
from tickloom.operators.history import (
    MONITOR_HISTORY_SIZE,
    union_history,
    decode_latest_ticks,
    get_latest_ticks,
)
from tickloom.operators.layers import with_parsed_timestamp
from tickloom.operators.selection import join_watch_list
from tickloom.schemas import (
    ARRIVAL_ORDER,
    DAILY_CHANGE_SCHEMA,
    DOUBLE,
    ENVELOPE_SCHEMA,
    TIMESTAMP,
    INT,
    LONG,
    STRING,
    build_schema,
)
from tickloom.sources.tables import Table
from tickloom.streaming.running import TableJob

_DISPLAY_SCHEMA = build_schema(id=STRING, current_price=DOUBLE, last_updated=STRING)
_HISTORY_SCHEMA = build_schema(ENVELOPE_SCHEMA, _DISPLAY_SCHEMA, position=INT)
_CHART_POINT_SCHEMA = build_schema(
    id=STRING,
    point=LONG,
    last_updated=TIMESTAMP,
    current_price=DOUBLE,
    title=STRING,
    color=STRING,
)


@dataclass(frozen=True)
class LiveMonitor(TableJob):
    """Retains the last ``size`` ticks in arrival order and rebuilds the card and chart tables after each batch.

    Results follow arrival order: the daily open is the day's first tick still in the history, and a late tick
    reverts its asset to that tick's day. :class:`~tickloom.streaming.daily.DailyChange` has neither limitation.
    """

    name = "monitor"

    watch_list: DataFrame
    size: int = MONITOR_HISTORY_SIZE

    @property
    def history(self) -> Table:
        return self.lake.table("monitor_history", _HISTORY_SCHEMA)

    @property
    def cards(self) -> Table:
        return self.lake.table("monitor_cards", DAILY_CHANGE_SCHEMA)

    @property
    def charts(self) -> Table:
        return self.lake.table("monitor_charts", _CHART_POINT_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the history, cards and charts. Ticks are identified by arrival position, so replays are idempotent."""
        new_ticks = decode_latest_ticks(batch_df, self.size, _DISPLAY_SCHEMA)
        self.history.replace(
            get_latest_ticks(
                union_history(self.history.read_for_update(), new_ticks).distinct(),
                self.size,
            )
        )

        watched_ticks = with_parsed_timestamp(
            join_watch_list(self.history.read(), self.watch_list)
        )
        point_number = (
            row_number()
            .over(Window.partitionBy("id").orderBy(*ARRIVAL_ORDER))
            .cast("long")
        )
        self.cards.overwrite(compute_latest_daily_change(watched_ticks, ARRIVAL_ORDER))
        self.charts.overwrite(
            watched_ticks.withColumns(
                {"point": point_number, "title": chart_title("id")}
            )
        )
