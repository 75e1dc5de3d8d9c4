"""Data lake layout. Defines every table and checkpoint under one root so that all stages use the same paths."""

from dataclasses import dataclass, replace

from pyspark.sql import SparkSession
from pyspark.sql.functions import asc, desc, unix_date
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.functions.times import epoch_hour, label_to_date, utc_date
from tickloom.sources.raw import RawFolder
from tickloom.sources.scratch import create_scratch_folder
from tickloom.sources.tables import DerivedPartitionColumn, Table

# Subtracting any possible tick's epoch day from this value gives a seven-digit number.
_MAX_EPOCH_DAY = 5_000_000


def partition_by_hour(timestamp_col: str) -> DerivedPartitionColumn:
    """Returns a partition column that holds the epoch hour of ``timestamp_col``."""
    return DerivedPartitionColumn("hour", schemas.LONG, epoch_hour(timestamp_col))


@dataclass(frozen=True)
class Lake:
    """A data lake whose layers are stored in ``format`` under ``root``, which may be any Hadoop URI."""

    spark: SparkSession
    root: str
    format: str = "parquet"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Creates an empty temporary lake that lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark))

    @property
    def raw(self) -> RawFolder:
        return RawFolder(self.spark, self.path("raw"))

    @property
    def bronze(self) -> Table:
        """The bronze table, partitioned by load date. Each load writes to one partition, so no shuffle is needed."""
        partition_col = DerivedPartitionColumn(
            "load_date", schemas.DATE, utc_date("processed_to_bronze")
        )
        return replace(
            self.table("bronze", schemas.BRONZE_SCHEMA, partition_col), rebalance=False
        )

    @property
    def silver(self) -> Table:
        return self.table(
            "silver", schemas.SILVER_SCHEMA, partition_by="last_updated_date"
        )

    @property
    def gold(self) -> Table:
        """The gold table, partitioned by a descending day number so that both partitions and rows sort newest first."""
        partition_col = DerivedPartitionColumn(
            "countdown",
            schemas.INT,
            _MAX_EPOCH_DAY - unix_date(label_to_date("date_hour_ref")),
        )
        sort_order = desc("date_hour_ref"), asc("name"), asc("current_price")
        return replace(
            self.table("gold", schemas.GOLD_SCHEMA, partition_col), order=sort_order
        )

    @property
    def hourly_means(self) -> Table:
        return self.table(
            "hourly_means", schemas.HOURLY_MEANS_TABLE_SCHEMA, partition_by="day"
        )

    @property
    def assets(self) -> Table:
        return self.table("assets", schemas.ASSET_PERIOD_SCHEMA)

    @property
    def quarantine(self) -> Table:
        return self.table("quarantine", schemas.QUARANTINED_MESSAGE_SCHEMA)

    @property
    def model_path(self) -> str:
        return self.path("model")

    def table(
        self,
        name: str,
        schema: StructType,
        partition_by: str | DerivedPartitionColumn | None = None,
    ) -> Table:
        return Table(self.spark, self.path(name), schema, partition_by, self.format)

    def checkpoint(self, stream_name: str) -> str:
        return self.path(f"checkpoints/{stream_name}")

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"
