"""Access to the raw folder, where the landing stream writes ticks as JSON Lines."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    replace,
    timestamp_micros,
    unix_micros,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from tickloom.functions.expressions import evaluate_once
from tickloom.functions.payloads import parse_json
from tickloom.schemas import TIMESTAMP, RAW_SCHEMA, STRING, build_schema
from tickloom.session import get_shuffle_partitions
from tickloom.sources.locations import Location
from tickloom.sources.scratch import WorkFolder
from tickloom.sources.tables import create_local_dataframe

_LINEAGE_COLUMNS = ("origin_file", "file_name")
_LINE_SCHEMA = build_schema(
    line=STRING, origin_file=STRING, file_name=STRING, modified_at=TIMESTAMP
)

# Raw files are small and compress well, so each task reads several input splits to avoid writing small files.
_SPLITS_PER_TASK = 16


@dataclass(frozen=True)
class RawFolder:
    """A raw folder, read through the landing job's commit logs or, if ``pattern`` is set, by matching file names.

    The landing job initially writes to the root directory. Each time it resumes without its checkpoint, it starts a
    new *section* (``resumed-1``, ``resumed-2``, ...) with its own commit log. Backfilled rows are stored in
    ``repair-`` directories, which are renamed into place only after they are fully written.
    """

    spark: SparkSession
    path: str
    pattern: str | None = None

    def rows(self) -> DataFrame:
        """Read the raw rows with their source file's path (``origin_file``) and name (``file_name``)."""
        return parse_raw_rows(self.lines(), keep=_LINEAGE_COLUMNS)

    def rows_before(self, section: int) -> DataFrame:
        """Read the rows committed in the sections before ``section``, plus any repair rows."""
        return parse_raw_rows(
            self._scan(self._sections_before(section) + self._repairs()),
            keep=_LINEAGE_COLUMNS,
        )

    def lines(self) -> DataFrame:
        """Read each unparsed ``line`` with the columns from :meth:`files`. Only a file's leading BOM is stripped."""
        return self._scan(self._folders())

    def lines_of(self, files: DataFrame) -> DataFrame:
        """Read the lines of the given ``files``. Files older than the oldest of them are pruned from the scan."""
        file_names = files.select("file_name")
        (min_mtime,) = (
            self.files()
            .join(file_names, "file_name", "left_semi")
            .agg(unix_micros(F.min("modified_at")))
            .first()
        )
        recent_lines = self.lines().filter(
            col("modified_at") >= timestamp_micros(lit(min_mtime).cast("long"))
        )
        return recent_lines.join(file_names, "file_name", "left_semi")

    def files(self) -> DataFrame:
        """List each file's ``origin_file``, ``file_name`` and ``modified_at`` without opening it."""
        listings = (
            self.spark.read.load(folder, "binaryFile", **self._options())
            for folder in self._folders()
        )
        return reduce(
            lambda a, b: a.union(b),
            (listing.select(_file_columns()) for listing in listings),
        )

    def add(self, df: DataFrame) -> DataFrame:
        """Atomically commit raw rows as new files and return the committed rows. Existing files are not modified."""
        staging_dir = WorkFolder(self.section(0), "_repair")
        df.select(RAW_SCHEMA.names).write.option("timeZone", "UTC").json(
            staging_dir.path, mode="append"
        )
        repair_dir = self.section(0) / staging_dir.name.removeprefix("_")
        staging_dir.rename(repair_dir)
        return parse_raw_rows(self._scan([repair_dir.path]))

    def section(self, index: int) -> Location:
        root_dir = Location(self.spark, self.path)
        return root_dir / f"resumed-{index}" if index else root_dir

    def commit_log(self, section: int) -> Location:
        return self.section(section) / "_spark_metadata"

    def last_section(self) -> int:
        matches = (
            re.fullmatch(r"resumed-(\d+)", name)
            for name in self.section(0).names("resumed-*")
        )
        return max((int(match[1]) for match in matches if match), default=0)

    def _folders(self) -> list[str]:
        folders = (
            [self.path]
            if self.pattern
            else self._sections_before(self.last_section() + 1) + self._repairs()
        )
        if not folders:
            raise FileNotFoundError(
                f"no landing has written to {self.path}; give a pattern to read plain files"
            )
        return folders

    def _sections_before(self, section: int) -> list[str]:
        return [
            self.section(index).path
            for index in range(section)
            if self.commit_log(index).exists()
        ]

    def _repairs(self) -> list[str]:
        return [
            (self.section(0) / name).path for name in self.section(0).names("repair-*")
        ]

    def _scan(self, folders: list[str]) -> DataFrame:
        lines = create_local_dataframe(self.spark, [], _LINE_SCHEMA)
        for folder in folders:
            text_df = self.spark.read.load(
                folder,
                "text",
                build_schema(line=STRING),
                lineSep="\n",
                **self._options(),
            )
            lines = lines.union(text_df.select("line", *_file_columns()))
        return lines.coalesce(
            max(
                get_shuffle_partitions(self.spark),
                lines.rdd.getNumPartitions() // _SPLITS_PER_TASK,
            )
        )

    def _options(self) -> dict:
        return (
            {"pathGlobFilter": self.pattern, "recursiveFileLookup": True}
            if self.pattern
            else {}
        )


def parse_lines(lines: DataFrame, schema: StructType = RAW_SCHEMA) -> DataFrame:
    """Parse each ``line`` into a ``record`` struct, which is null unless the line is a single complete JSON object."""
    return lines.withColumn("record", evaluate_once(parse_json("line", schema)))


def parse_raw_rows(
    lines: DataFrame,
    fields: Sequence[str] = tuple(RAW_SCHEMA.names),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse JSON lines, drop malformed ones, and return the raw ``fields`` followed by the ``keep`` columns."""
    parsed_df = parse_lines(lines, StructType([RAW_SCHEMA[name] for name in fields]))
    return parsed_df.filter(col("record").isNotNull()).select("record.*", *keep)


def _file_columns() -> list[Column]:
    """Return the file metadata columns, decoding the path and name because Spark reports them percent-encoded."""
    return [
        _unquote(col("_metadata.file_path")).alias("origin_file"),
        _unquote(col("_metadata.file_name")).alias("file_name"),
        col("_metadata.file_modification_time").alias("modified_at"),
    ]


def _unquote(text: Column) -> Column:
    """Decode percent-encoded text, preserving plus signs."""
    return when(
        text.contains("%"), url_decode(replace(text, lit("+"), lit("%2B")))
    ).otherwise(text)
