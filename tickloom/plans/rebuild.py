"""Full rebuilds. Each stage reads the previous stage's stored output and overwrites its own, so any can be rerun."""

import logging
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, first, lit

from tickloom.forecast.forest import DEFAULT_FOREST, ForestSettings
from tickloom.forecast.next_hour import forecast
from tickloom.operators.audits import classify_lines
from tickloom.operators.layers import (
    to_bronze,
    to_gold,
    to_silver,
    with_parsed_timestamp,
)
from tickloom.plans.lake import Lake
from tickloom.schemas import TICK_KEY
from tickloom.sources.raw import parse_raw_rows
from tickloom.sources.tables import Table, create_local_dataframe

log = logging.getLogger(__name__)


class RowCountError(RuntimeError):
    """Raised when a job's output row count does not match its input row count."""


@dataclass(frozen=True)
class LayerCounts:
    bronze_rows: int
    silver_rows: int
    gold_rows: int


def rebuild_bronze(raw: DataFrame, bronze: Table, clock: datetime | None = None) -> int:
    """Overwrites bronze with the raw rows that have an id. Reads the table back and returns its row count."""
    bronze.overwrite(to_bronze(raw, clock))
    return count_table_rows(bronze)


def rebuild_silver(
    bronze: DataFrame, silver: Table, clock: datetime | None = None
) -> None:
    """Overwrites silver with the deduplicated bronze ticks."""
    silver.overwrite(to_silver(bronze, clock))


def rebuild_gold(silver: DataFrame, gold: Table) -> None:
    """Overwrites gold with one row per tick. A lake's gold table is sorted newest first."""
    gold.overwrite(to_gold(silver))


def rebuild_layers(lake: Lake, raw: DataFrame | None = None) -> LayerCounts:
    """Rebuilds bronze, silver and gold from ``raw``, which defaults to the lake's committed raw rows."""
    bronze_count = rebuild_bronze(lake.raw.rows() if raw is None else raw, lake.bronze)
    rebuild_silver(lake.bronze.read(), lake.silver)
    rebuild_gold(lake.silver.read(), lake.gold)
    return LayerCounts(
        bronze_count, count_table_rows(lake.silver), count_table_rows(lake.gold)
    )


def rebuild_and_forecast(
    lake: Lake,
    name: str,
    raw: DataFrame | None = None,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Runs all batch stages. Returns one row with each layer's row count and the forecast (null if unavailable)."""
    counts = rebuild_layers(lake, raw)
    report = forecast(lake.gold.read(), name, settings)
    return report.agg(
        *[
            lit(count).cast("long").alias(layer)
            for layer, count in asdict(counts).items()
        ],
        *[first(column).alias(column) for column in report.columns],
    )


def rebuild_with_audit(lake: Lake, lines: DataFrame | None = None) -> DataFrame:
    """Rebuilds the layers and returns a one-row reconciliation report covering every raw line.

    Raw lines and distinct bronze ticks are counted independently of the rebuild, and :class:`RowCountError` is
    raised if the stored tables do not match those counts. Files that land during the run are left for the next one.
    """
    lines = lake.raw.lines() if lines is None else lines
    actual = rebuild_layers(lake, parse_raw_rows(lines, keep=["origin_file"]))
    count_exprs = [
        count_if(col("kind") == kind)
        for kind in ("blank", "malformed", "keyless", "keyed")
    ]
    blank, malformed, keyless, keyed = classify_lines(lines).agg(*count_exprs).first()
    distinct_tick_count = (
        with_parsed_timestamp(lake.bronze.read()).select(*TICK_KEY).distinct().count()
    )
    expected = LayerCounts(keyed, distinct_tick_count, distinct_tick_count)
    if actual != expected:
        raise RowCountError(
            f"the raw lines should give {expected}, but the lake holds {actual}"
        )
    metrics = {
        "raw_lines": blank + malformed + keyless + keyed,
        "blank_lines": blank,
        "malformed_lines": malformed,
        "keyless_rows": keyless,
        "bronze_rows": actual.bronze_rows,
        "repeated_rows": actual.bronze_rows - actual.silver_rows,
        "silver_rows": actual.silver_rows,
        "gold_rows": actual.gold_rows,
    }
    return create_local_dataframe(
        lake.spark,
        [list(metrics.values())],
        ", ".join(f"{name} long" for name in metrics),
    )


def count_table_rows(table: Table) -> int:
    """Logs and returns the table's row count."""
    count = table.read_or_empty().count()
    log.info("%s now holds %d rows", table.path, count)
    return count
