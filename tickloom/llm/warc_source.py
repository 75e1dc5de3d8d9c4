"""The ``warc`` data source: reads and writes directories of WARC files on any file system that PyArrow supports.

String and long columns map to headers by name (e.g. ``warc_target_uri`` to ``WARC-Target-URI``), so a schema can select
any header. Three columns are special: ``file`` is the source path, ``http_head`` holds the HTTP status line and headers
if the block has them, and ``payload`` holds the remaining raw bytes of the block.

Predicates on headers are pushed down, and non-matching records are skipped once their headers are read. All blocks are
skipped if the schema has neither ``http_head`` nor ``payload``. A corrupt file fails the job with an error naming it.

Spark 4.1 applies the predicates last pushed into a Python source to every scan of the same DataFrame, so a self-join
of response and revisit records would silently return wrong results. Pushdown is therefore opt-in via the ``pushDown``
option, and :func:`read_warc` enables it for a condition shared by all scans of the returned DataFrame.
"""

import operator
import zlib
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from io import BufferedReader
from math import ceil
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.llm.tasks import ship_library, slice_by_size
from tickloom.llm.warc_format import WarcError, encode_record, gzip_member, read_records
from tickloom.schemas import BINARY, LONG, STRING, build_schema
from tickloom.sources.locations import Location

HEADERS = build_schema(
    warc_type=STRING,
    warc_record_id=STRING,
    warc_date=STRING,
    warc_target_uri=STRING,
    warc_payload_digest=STRING,
    warc_refers_to=STRING,
    content_type=STRING,
    content_length=LONG,
)
BLOCK = build_schema(http_head=STRING, payload=BINARY)

_NON_HEADER_COLUMNS = {"file", *BLOCK.names}
_ACRONYMS = {"warc", "id", "uri", "ip"}
_BATCH_BYTES = 2**22

_FILTER_OPERATORS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
    datasource.In: lambda value, options: value in options
    or (None if None in options else False),
}


def register(spark: SparkSession) -> None:
    """Register ``format("warc")`` with the session and enable filter pushdown for Python data sources."""
    ship_library(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    if not spark.conf.get("spark.tickloom.warc.registered", None):
        spark.dataSource.register(WarcSource)
        spark.conf.set("spark.tickloom.warc.registered", "true")


def read_warc(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    where: Column | str = "true",
    **options: str,
) -> DataFrame:
    """Read records matching ``where`` from a file, or from all ``.warc`` and ``.warc.gz`` files under a directory.

    Missing headers are null. Only ``where`` is pushed down. Spark evaluates any later filters itself, because it
    cannot push them past the nondeterministic ``spark_partition_id()`` filter.
    """
    register(spark)
    options = {
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        "pushDown": "true",
        **options,
    }
    records_df = spark.read.load(Location(spark, path).uri, "warc", schema, **options)
    return records_df.where(where).where(spark_partition_id() >= 0)


def write_warc(records_df: DataFrame, path: str, **options: str) -> None:
    """Append one record per row to a directory, in new files. Null headers are omitted; null payloads become empty."""
    register(records_df.sparkSession)
    records_df.write.save(
        Location(records_df.sparkSession, path).uri, "warc", "append", **options
    )


class WarcSource(datasource.DataSource):
    """Spark data source for WARC files.

    Read options: ``pushDown``, ``maxPartitionBytes``, ``minPartitions``.
    Write options: ``maxFileBytes``, ``gzipLevel`` (0 to 9).
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return build_schema(HEADERS, BLOCK, file=STRING)

    def reader(self, schema: StructType) -> "WarcReader":
        partition_limits = self._number("maxPartitionBytes", 2**27), self._number(
            "minPartitions", 1
        )
        return WarcReader(
            self.options["path"],
            schema,
            *partition_limits,
            self.options.get("pushDown") == "true",
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("an archive is only ever added to; write in append mode")
        return WarcWriter(
            self.options["path"],
            self._number("maxFileBytes", 2**27),
            self._number("gzipLevel", 1),
        )

    def _number(self, option: str, default: int) -> int:
        return int(self.options.get(option, default))


@dataclass
class FileGroup(datasource.InputPartition, datasource.WriterCommitMessage):
    """The files read or written by a single task."""

    paths: list[str]


@dataclass
class WarcReader(datasource.DataSourceReader):
    uri: str
    schema: StructType
    max_partition_bytes: int
    min_partitions: int
    push_down: bool
    filters: Sequence[datasource.Filter] = ()

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        self.filters = [
            predicate
            for predicate in filters
            if self.push_down and _is_header_predicate(predicate)
        ]
        return [predicate for predicate in filters if predicate not in self.filters]

    def partitions(self) -> list[FileGroup]:
        """Group files into partitions by size. Files are not splittable, as WARC has no reliable record delimiter."""
        fs, path = _resolve_file_system(self.uri)
        files = [fs.get_file_info(path)]
        if not files[0].is_file:
            files = sorted(
                fs.get_file_info(FileSelector(path, recursive=True)),
                key=lambda file: file.path,
            )
            files = [
                file
                for file in files
                if file.is_file and file.base_name.endswith((".warc", ".warc.gz"))
            ]
        sizes = [file.size for file in files]
        max_bytes = max(
            1, min(self.max_partition_bytes, ceil(sum(sizes) / self.min_partitions))
        )
        return [
            FileGroup([file.path for file in files[group]])
            for group in slice_by_size(sizes, max_bytes)
        ] or [FileGroup([])]

    def read(self, partition: FileGroup) -> Iterator[pa.RecordBatch]:
        fs = _resolve_file_system(self.uri)[0]
        schema = to_arrow_schema(self.schema)
        rows, batch_bytes = [], 0
        for path in partition.paths:
            for row in self._rows(fs, path):
                rows.append(row)
                batch_bytes += 512 + len(row.get("payload", b""))
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, fs: FileSystem, path: str) -> Iterator[dict]:
        columns = [
            (field.name, field.name.lower().replace("_", "-"), field.dataType == STRING)
            for field in self.schema
            if field.name not in _NON_HEADER_COLUMNS
        ]

        def to_row(headers: dict[str, str]) -> dict:
            return {
                name: headers.get(key) if is_string else _parse_int(headers.get(key))
                for name, key, is_string in columns
            }

        def matches_filters(headers: dict[str, str]) -> bool:
            row = to_row(headers) if self.filters else {}
            return all(
                _evaluate_predicate(predicate, row) for predicate in self.filters
            )

        include_blocks = any(name in self.schema.names for name in BLOCK.names)
        try:
            with BufferedReader(fs.open_input_file(path), 2**20) as file:
                for headers, block in read_records(
                    file, matches_filters, include_blocks
                ):
                    yield to_row(headers) | {"file": path} | (
                        _split_block(headers, block) if include_blocks else {}
                    )
        except (WarcError, zlib.error) as error:
            raise WarcError(f"{path}: {error}") from error


@dataclass
class WarcWriter(datasource.DataSourceArrowWriter):
    """Stages output in ``.open`` files, which readers ignore. Only files from committed task attempts are renamed."""

    uri: str
    max_file_bytes: int
    gzip_level: int

    def write(self, iterator: Iterator[pa.RecordBatch]) -> FileGroup:
        fs, output_dir = _resolve_file_system(self.uri)
        fs.create_dir(output_dir)
        records = (record for batch in iterator for record in self._encode(batch))
        paths = []
        for first_record in records:
            paths.append(
                f"{output_dir}/part-{uuid4().hex}.warc{'.gz' if self.gzip_level else ''}.open"
            )
            with fs.open_output_stream(
                paths[-1], compression=None, buffer_size=2**20
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self.max_file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return FileGroup(paths)

    def commit(self, messages: list[FileGroup | None]) -> None:
        fs, output_dir = _resolve_file_system(self.uri)
        fs.create_dir(output_dir)
        paths = _written_paths(messages)
        with ThreadPoolExecutor(32) as pool:
            list(
                pool.map(fs.move, paths, [path.removesuffix(".open") for path in paths])
            )

    def abort(self, messages: list[FileGroup | None]) -> None:
        """Delete this job's files, including any renamed by a failed commit, so that a retry creates no duplicates."""
        fs = _resolve_file_system(self.uri)[0]
        paths = _written_paths(messages)
        for file in fs.get_file_info(
            [*paths, *(path.removesuffix(".open") for path in paths)]
        ):
            if file.is_file:
                fs.delete_file(file.path)

    def _encode(self, batch: pa.RecordBatch) -> Iterator[bytes]:
        excluded_columns = {*_NON_HEADER_COLUMNS, "content_length"}
        header_names = {
            name: _header_name(name)
            for name in batch.schema.names
            if name not in excluded_columns
        }
        for start in range(0, len(batch), 256):
            for row in batch.slice(start, 256).to_pylist():
                http_head = (
                    f"{row['http_head']}\r\n\r\n".encode()
                    if row.get("http_head")
                    else b""
                )
                headers = {
                    header: row[name]
                    for name, header in header_names.items()
                    if row[name] is not None
                }
                record = encode_record(headers, http_head + (row.get("payload") or b""))
                yield (
                    gzip_member(record, self.gzip_level) if self.gzip_level else record
                )


def _written_paths(messages: list[FileGroup | None]) -> list[str]:
    return [path for message in messages if message for path in message.paths]


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path. Hadoop leaves paths unescaped and uses ``s3a`` for S3."""
    scheme, colon, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}:{quote(rest, safe='/:@')}" if colon else uri
    )


def _is_header_predicate(predicate: datasource.Filter) -> bool:
    if isinstance(predicate, datasource.Not):
        return _is_header_predicate(predicate.child)
    supported_types = (
        *_FILTER_OPERATORS,
        datasource.IsNull,
        datasource.IsNotNull,
        datasource.EqualNullSafe,
    )
    return (
        isinstance(predicate, supported_types)
        and predicate.attribute[0] not in _NON_HEADER_COLUMNS
    )


def _evaluate_predicate(predicate: datasource.Filter, row: dict) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic: a comparison with a missing header returns ``None``."""
    if isinstance(predicate, datasource.Not):
        child_result = _evaluate_predicate(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, datasource.IsNull | datasource.IsNotNull):
        return (value is None) == isinstance(predicate, datasource.IsNull)
    if isinstance(predicate, datasource.EqualNullSafe):
        return value == predicate.value
    return (
        None
        if value is None
        else _FILTER_OPERATORS[type(predicate)](value, predicate.value)
    )


def _split_block(headers: dict[str, str], block: bytes) -> dict:
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return {"payload": block}
    http_head, _, payload = block.partition(b"\r\n\r\n")
    return {"http_head": http_head.decode(errors="replace"), "payload": payload}


def _header_name(column: str) -> str:
    return "-".join(
        word.upper() if word in _ACRONYMS else word.capitalize()
        for word in column.lower().split("_")
    )


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
