"""Archive source: a directory of Parquet tables containing the input for every pipeline stage.

Jobs can run against an archive without a broker or a live raw folder, for backfills, audits and test runs.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.functions.times import calendar_columns
from tickloom.sources.archived_files import ArchivedFolder
from tickloom.sources.topics import FileTopic


@dataclass(frozen=True)
class Archive:
    """Reader for the tables under ``path``, each stored as a file or directory named ``<table>.parquet``."""

    spark: SparkSession
    path: str

    def responses(self) -> DataFrame:
        """Read the market API responses that have not been published."""
        return self._table("api_responses", schemas.RESPONSE_SCHEMA)

    def topic(self) -> FileTopic:
        """The retained messages. ``spark.tickloom.archive.filesPerBatch`` makes their micro-batches smaller."""
        max_files = self.spark.conf.get("spark.tickloom.archive.filesPerBatch", None)
        return FileTopic(
            self._path("topic_messages"),
            options={"maxFilesPerTrigger": max_files} if max_files else {},
        )

    def messages(self) -> DataFrame:
        return self.topic().read(self.spark)

    def message_stream(self) -> DataFrame:
        return self.topic().stream(self.spark)

    def landed_lines(self) -> DataFrame:
        """Read the archived raw files, one row per line."""
        return self._table("landed_lines", schemas.LANDED_LINE_SCHEMA)

    def landing_commits(self) -> DataFrame:
        """Read the list of raw files committed by the landing job."""
        return self._table("landing_commits", schemas.LANDING_COMMIT_SCHEMA)

    def bronze(self) -> DataFrame:
        return self._table("bronze_ticks", schemas.BRONZE_SCHEMA)

    def silver(self) -> DataFrame:
        """Read the tick history, recomputing the calendar columns because an archive may not have populated them."""
        ticks = self._table("tick_history", schemas.SILVER_SCHEMA)
        return ticks.withColumns(calendar_columns("last_updated"))

    def watch_list(self) -> DataFrame:
        return self._table("watch_list", schemas.WATCH_LIST_SCHEMA)

    def raw_folder(self, pattern: str = "*") -> ArchivedFolder:
        """Return the archived raw files whose names match ``pattern``."""
        return ArchivedFolder(self.landed_lines(), pattern)

    def _table(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))

    def _path(self, table_name: str) -> str:
        return f"{self.path}/{table_name}.parquet"
