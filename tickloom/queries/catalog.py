"""Registry of queries by name, used by the CLI and the tests."""

from collections.abc import Callable
from inspect import getmodule, isfunction

from pyspark.sql import DataFrame, SparkSession

from tickloom.queries import (
    forecasts,
    hourly,
    indicators,
    landing,
    layers,
    live,
    market,
    messages,
    quality,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (
        messages,
        landing,
        layers,
        market,
        hourly,
        indicators,
        quality,
        forecasts,
        live,
    )
    for name, member in vars(module).items()
    if isfunction(member) and getmodule(member) is module and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Returns the query's reference SQL, or None if it has no SQL equivalent."""
    return getattr(getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
