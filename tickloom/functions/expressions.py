"""General-purpose helpers for building column expressions."""

from collections.abc import Callable, Collection, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    explode,
    isnull,
    lit,
    pmod,
    struct,
    transform,
)

ColumnOrName = Column | str


def column(col: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``. An existing ``Column`` is returned unchanged."""
    return F.col(col) if isinstance(col, str) else col


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [col.alias(name) for name, col in columns.items()]


def floor_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer floor division, avoiding the conversion to double in ``floor(a / b)``."""
    return call_function(
        "div", column(dividend) - pmod(dividend, lit(divisor)), lit(divisor)
    )


def bind(expr: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(expr)``, evaluating ``expr`` only once however often ``fn`` references it."""
    return transform(array(expr), fn)[0]


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so that downstream filters do not re-evaluate it.

    Predicate pushdown inlines a projected expression into the filter, which doubles the cost of parsing. Spark
    does not push a filter below the generator that produces the filter's input.
    """
    return explode(array(expr))


def nulls_last(columns: Iterable[ColumnOrName]) -> Column:
    """Build a struct sort key that orders by ``columns`` ascending, with nulls last."""
    fields = [field for col in columns for field in (isnull(col), column(col))]
    return struct(*[field.alias(f"part_{index}") for index, field in enumerate(fields)])


def null_safe_isin(col: ColumnOrName, values: Collection) -> Column:
    """Check whether ``col`` is in ``values``, which may include ``None``. The result is never null."""
    col = column(col)
    is_match = col.isNotNull() & col.isin(
        [value for value in values if value is not None]
    )
    return (
        is_match | col.isNull() if any(value is None for value in values) else is_match
    )
