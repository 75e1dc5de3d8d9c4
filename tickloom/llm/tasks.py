"""Running NumPy code on texts inside Spark's tasks."""

from collections.abc import Callable, Iterator, Sequence
from io import BytesIO
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import arrow_udf, count_if, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from tickloom.sources.locations import Location
from tickloom.sources.scratch import materialize, create_scratch_folder

# NumPy needs a few dozen bytes for each character, so a slice of this size stays close to the processor's cache.
SLICE_BYTES = 2**18

_contexts_with_library = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Sends this library to the executors, once, so that it has to be installed only where the application starts."""
    package = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _contexts_with_library or not package.is_dir():
        return
    content = BytesIO()
    with ZipFile(content, "w", strict_timestamps=False) as archive:
        for source in sorted(package.rglob("*.py")):
            archive.write(source, source.relative_to(package.parent))
    target = (
        Location(spark, create_scratch_folder(spark)) / f"{package.name}-sources.zip"
    )
    target.write_bytes(content.getvalue())
    spark.sparkContext.addPyFile(target.uri)
    _contexts_with_library.add(spark.sparkContext)


def broadcast_value[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcasts an object of bounded size. A Python worker keeps it, with whatever it caches, from task to task."""
    ship_library(spark)
    return spark.sparkContext.broadcast(value)


def slice_by_size(sizes: Sequence[int] | np.ndarray, limit: int) -> list[slice]:
    """Cuts a sequence into runs whose sizes add up to less than ``limit`` plus the size of their last item."""
    begins_in = (np.cumsum(sizes) - sizes) // limit
    cuts = np.flatnonzero(np.diff(begins_in, prepend=-1)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*cuts, len(sizes)])]


def iter_text_slices(
    column: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[tuple[slice, list[str]]]:
    """The rows and the whole texts of a column, about ``limit`` bytes at a time."""
    content = column.cast(pa.large_binary()).fill_null(b"")
    for rows in slice_by_size(pc.binary_length(content).to_numpy(), limit):
        yield rows, [
            text.decode(errors="replace") for text in content[rows].to_pylist()
        ]


def make_text_udf(
    spark: SparkSession,
    function: Callable,
    returns: DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """``function`` as an Arrow UDF of a text column and any numeric columns.

    It is called with a list of texts and an array for each further column. It returns a value for each text or, if
    ``returns`` is a struct, a sequence of values for each field.
    """
    shared = broadcast_value(spark, function)
    arrow_type = to_arrow_type(returns)

    def run(*columns: pa.Array) -> pa.Array:
        texts, *others = columns
        results = [pa.array([], arrow_type)]
        for rows, some_texts in iter_text_slices(texts, slice_bytes):
            values = shared.value(
                some_texts, *(other[rows].to_numpy() for other in others)
            )
            results.append(_as_arrow(values, arrow_type))
        return pa.concat_arrays(results)

    run.__name__ = getattr(function, "func", function).__name__
    return arrow_udf(run, returns)


def with_fields(
    docs: DataFrame,
    function: Callable,
    fields: StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Adds the ``fields`` that ``function`` computes from each text, without a shuffle."""
    result = make_text_udf(docs.sparkSession, function, fields, slice_bytes)("text")
    return docs.withColumns({name: result[name] for name in fields.names})


def materialize_and_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Stores ``rows`` in scratch space, and counts those that meet the condition as they are written."""
    written = Observation()
    return (
        materialize(rows.observe(written, count_if(expr(condition)).alias("rows"))),
        written.get["rows"],
    )


def to_list_array(bounds: np.ndarray, values) -> pa.ListArray:
    """The lists ``values[bounds[0]:bounds[1]]``, ``values[bounds[1]:bounds[2]]`` and so on."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that none of the caller's columns has."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def _as_arrow(values, arrow_type: pa.DataType) -> pa.Array:
    if pa.types.is_struct(arrow_type):
        children = [
            _as_arrow(child, field.type)
            for child, field in zip(values, arrow_type, strict=True)
        ]
        return pa.StructArray.from_arrays(children, fields=list(arrow_type))
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
