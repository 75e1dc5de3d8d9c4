"""Read and write tables stored as plain Parquet or ORC directories, or as Delta tables."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from tickloom.functions.expressions import ColumnOrName, column, null_safe_isin
from tickloom.schemas import build_schema
from tickloom.sources.locations import Location
from tickloom.sources.scratch import WorkFolder, cached

# Formats with native atomic writes.
_TRANSACTIONAL_FORMATS = ("delta",)


@dataclass(frozen=True)
class DerivedPartitionColumn:
    """A partition column that is computed on write and hidden from readers of the table."""

    name: str
    kind: DataType
    value: Column


@dataclass(frozen=True)
class Table:
    """A table with a declared schema, optionally partitioned by a date or numeric column and sorted by ``order``.

    Concurrent writers are not supported. Each change is written once to a staging directory and moved into place only
    when complete, so a failed write leaves the table unchanged. If a writer crashes during the move, the next writer
    completes it. Existing rows are only ever deleted by Spark's own overwrite.

    Writes shuffle rows by partition column. Disable ``rebalance`` if the input is already partitioned that way.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | DerivedPartitionColumn | None = None
    format: str = "parquet"
    order: Sequence[Column] = ()
    rebalance: bool = True

    @property
    def partition(self) -> DerivedPartitionColumn | None:
        spec = self.partition_by
        return (
            DerivedPartitionColumn(spec, self.schema[spec].dataType, F.col(spec))
            if isinstance(spec, str)
            else spec
        )

    def exists(self) -> bool:
        return self._folder.exists()

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the table, optionally filtered by ``predicate``, which may reference a derived partition column.

        A missing table raises an error, so that a mistyped path cannot empty downstream tables.
        """
        df = self._load(self.path)
        return (df if predicate is None else df.where(predicate)).select(
            self.schema.names
        )

    def read_or_empty(self, predicate: Column | None = None) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has not been created yet."""
        return self.read(predicate) if self.exists() else self._nothing(self.schema)

    def read_for_update(self, like: DataFrame | None = None) -> DataFrame:
        """Recover pending writes and read any existing rows, limited to the partitions that ``like`` maps to.

        Other partitions are not even listed, so the cost does not grow with the table's history.
        """
        self.recover()
        if like is None or self.partition_by is None or not self.exists():
            return self.read_or_empty()
        col_name = self.partition.name
        partition_expr = self.partition.value
        if not self._is_plain:
            return self.read(occurs_in(col_name, like, partition_expr))
        partition_values = (
            "__HIVE_DEFAULT_PARTITION__" if value is None else value
            for value in _collect_distinct_strings(like, partition_expr)
        )
        paths = [
            folder.path
            for value in partition_values
            if (folder := self._folder / f"{col_name}={value}").exists()
        ]
        return (
            self._load(self.path, paths).select(self.schema.names)
            if paths
            else self._nothing(self.schema)
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table's data and schema. Existing rows stay readable until the new data is fully written."""
        self.recover()
        output_df = self._laid_out(df)
        if self._is_plain:
            self._stage_and_apply("overwrite", output_df)
        else:
            self._overwrite(output_df, "static")

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as an all-or-nothing write. Existing files are not modified."""
        self.recover()
        output_df = self._laid_out(df, across_files=False)
        if self._is_plain:
            self._stage_and_apply("append", output_df)
        else:
            self._writer(output_df).mode("append").save(self.path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions in ``df``, or the whole table if unpartitioned. ``df`` may read from this table.

        Spark's dynamic partition overwrite does its own staging and renaming, so only a marker records the swap.
        """
        self.recover()
        if self.partition_by is None or not self.exists():
            self.overwrite(df)
            return
        marker_dir = WorkFolder(self._staging, "swap")
        (marker_dir / "_READY").write_text()
        self._overwrite(self._laid_out(df), "dynamic")
        marker_dir.remove()

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df``, replacing existing rows that match on ``keys``. A key must never change partition."""
        self.recover()
        if not self.exists():
            self.replace(df)
            return
        with cached(df.select(self.schema.names)) as updates_df:
            existing_df = self.read_for_update(like=updates_df).alias("stored")
            join_condition = [
                F.col(f"stored.{key}").eqNullSafe(F.col(f"new.{key}")) for key in keys
            ]
            unmatched_df = existing_df.join(
                updates_df.alias("new"), join_condition, "left_anti"
            )
            self.replace(unmatched_df.unionByName(updates_df))

    def recover(self) -> None:
        """Complete any change that was fully staged but not fully applied. Called before every write."""
        for name in self._staging.names():
            self._apply(self._staging / name)

    @property
    def _is_plain(self) -> bool:
        return self.format not in _TRANSACTIONAL_FORMATS

    @property
    def _folder(self) -> Location:
        return Location(self.spark, self.path)

    @property
    def _staging(self) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}.staging")

    @property
    def _stored_schema(self) -> StructType:
        spec = self.partition_by
        return (
            build_schema(self.schema, **{spec.name: spec.kind})
            if isinstance(spec, DerivedPartitionColumn)
            else self.schema
        )

    def _stage_and_apply(self, mode: str, df: DataFrame) -> None:
        staging_dir = WorkFolder(self._staging, mode)
        try:
            self._writer(df).save((staging_dir / "rows").path)
        except Exception:
            staging_dir.remove()
            raise
        (staging_dir / "_READY").write_text()
        self._apply(staging_dir)
        staging_dir.remove()

    def _apply(self, staging_dir: Location) -> None:
        """Apply a staged change. This is idempotent and can resume after an interruption at any step."""
        ready_marker = staging_dir / "_READY"
        moving_marker = staging_dir / "_MOVING"
        if ready_marker.exists():
            if staging_dir.name.startswith("overwrite") and self.exists():
                self._overwrite(self._nothing(self._stored_schema), "static")
            elif staging_dir.name.startswith("swap"):
                self._finish_swap()
            ready_marker.rename(moving_marker)
        if moving_marker.exists():
            (staging_dir / "rows").move_data_into(self._folder)
            moving_marker.rename(staging_dir / "_APPLIED")

    def _finish_swap(self) -> None:
        """Commit partitions that Spark had fully staged but not yet moved when it crashed."""
        for name in self._folder.names(".spark-staging-*"):
            staging_dir = self._folder / name
            if (staging_dir / "_SUCCESS").exists():
                self._overwrite(self._load(staging_dir.path), "dynamic")
                (staging_dir / "_SUCCESS").rename(staging_dir / "_APPLIED")

    def _overwrite(self, df: DataFrame, mode: str) -> None:
        writer = self._writer(df).options(
            partitionOverwriteMode=mode, overwriteSchema=mode == "static"
        )
        writer.mode("overwrite").save(self.path)

    def _load(self, path: str, partition_paths: list[str] | None = None) -> DataFrame:
        reader = self.spark.read.format(self.format)
        if self._is_plain:
            reader = reader.schema(self._stored_schema)
        return (
            reader.load(partition_paths, basePath=path)
            if partition_paths
            else reader.load(path)
        )

    def _nothing(self, schema: StructType) -> DataFrame:
        return create_local_dataframe(self.spark, [], schema)

    def _laid_out(self, df: DataFrame, across_files: bool = True) -> DataFrame:
        """Sort or rebalance ``df`` for writing. Both limit files per partition and split large partitions across tasks.

        A global sort (``across_files``) needs an extra sampling pass, which is wasted when appending to existing data.
        """
        df = df.select(self.schema.names)
        partition_cols = []
        if partition := self.partition:
            df = df.withColumn(partition.name, partition.value)
            partition_cols = [partition.name]
        if self.order and across_files:
            return df.orderBy(*partition_cols, *self.order)
        if partition_cols and self.rebalance:
            df = df.hint("rebalance", *partition_cols)
        return (
            df.sortWithinPartitions(*partition_cols, *self.order) if self.order else df
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format(self.format)
        return writer.partitionBy(self.partition.name) if self.partition_by else writer


def occurs_in(
    col: ColumnOrName, lookup_df: DataFrame, lookup_col: ColumnOrName | None = None
) -> Column:
    """Return a never-null predicate for whether ``col`` occurs in ``lookup_col`` (default ``col``) of ``lookup_df``.

    Distinct values are collected to the driver, so use this for low-cardinality columns such as dates or hours.
    """
    lookup_col = col if lookup_col is None else lookup_col
    _, dtype = lookup_df.select(lookup_col).dtypes[0]
    return null_safe_isin(
        col,
        [
            None if value is None else lit(value).cast(dtype)
            for value in _collect_distinct_strings(lookup_df, lookup_col)
        ],
    )


def _collect_distinct_strings(df: DataFrame, col: ColumnOrName) -> list[str | None]:
    """Collect distinct values as strings, since ticks can fall in years 0 and 10000, outside Python's date range."""
    return [
        value
        for (value,) in df.select(column(col).alias("v"))
        .distinct()
        .selectExpr("string(v)")
        .collect()
    ]


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small or empty DataFrame via Arrow, which embeds the rows as constants in the query plan."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)
