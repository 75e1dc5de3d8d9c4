"""Read and restore a raw folder that was archived as a table with one row per line."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, md5, substring_index

from tickloom.functions.expressions import floor_div
from tickloom.schemas import STRING, build_schema
from tickloom.session import get_shuffle_partitions
from tickloom.sources.raw import RawFolder
from tickloom.sources.scratch import materialize, create_scratch_folder

# Larger files are restored in chunks so that no single task has to process an entire file.
_LINES_PER_CHUNK = 1_000_000


@dataclass(frozen=True)
class ArchivedFolder:
    """Files archived in a ``table`` of lines, filtered by a file name pattern in which ``*`` is the only wildcard.

    Jobs read them as files, just as they do in a lake. Only the requested files are restored to scratch storage,
    which can be on any file system.
    """

    table: DataFrame
    pattern: str = "*"

    def files(self) -> DataFrame:
        return self._matching().select("file_name").distinct()

    def lines_of(self, files: DataFrame) -> DataFrame:
        return self.restore(files).lines()

    def restore(self, files: DataFrame | None = None) -> RawFolder:
        """Restore the matching files to a raw folder, optionally limited to those listed in ``files``.

        Spark's writer cannot set file names, and an archived name may be too long or invalid for the file system. The
        output is therefore partitioned by a short hash key, which is used to look up the file name on read.
        """
        spark = self.table.sparkSession
        lines = self._matching()
        if files is not None:
            lines = lines.join(files.select("file_name"), "file_name", "left_semi")
        keyed_df = lines.withColumn(
            "key",
            md5(concat_ws("/", floor_div("line_no", _LINES_PER_CHUNK), "file_name")),
        )
        # Materialize the lookup table so Spark knows it is small and can broadcast it instead of shuffling the lines.
        lookup_df = materialize(keyed_df.select("key", "file_name").distinct())
        folder = _RestoredFolder(spark, create_scratch_folder(spark), names=lookup_df)
        sorted_df = keyed_df.repartition(
            get_shuffle_partitions(spark), "key"
        ).sortWithinPartitions("key", "line_no")
        sorted_df.select("key", "line").write.partitionBy("key").text(
            f"{folder.path}/restored"
        )
        return folder

    def _matching(self) -> DataFrame:
        name_regex = (
            r"(?s)\A" + ".*".join(map(re.escape, self.pattern.split("*"))) + r"\z"
        )
        return self.table.filter(col("file_name").rlike(name_regex))


@dataclass(frozen=True, kw_only=True)
class _RestoredFolder(RawFolder):
    """A raw folder that treats all restored files as committed. ``names`` maps each ``key`` to its ``file_name``."""

    names: DataFrame

    def lines(self) -> DataFrame:
        reader = self.spark.read.options(lineSep="\n", recursiveFileLookup=True)
        restored_df = reader.load(
            f"{self.path}/restored", "text", build_schema(line=STRING)
        ).select(
            "line",
            substring_index(
                substring_index("_metadata.file_path", "/key=", -1), "/", 1
            ).alias("key"),
            col("_metadata.file_modification_time").alias("modified_at"),
        )
        enriched_df = restored_df.join(self.names, "key").withColumn(
            "origin_file", concat(lit(f"{self.path}/"), "file_name")
        )
        return self._scan(self._repairs()).unionByName(enriched_df.drop("key"))

    def files(self) -> DataFrame:
        return self.lines().drop("line").distinct()
