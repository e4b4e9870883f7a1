"""Read and write Parquet tables stored as `<name>.parquet` under a common root folder."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.errors import IncompleteTableError
from tillhouse.sources import filesystem

log = logging.getLogger(__name__)

BATCH_COLUMN = "batch"
_SUCCESS_MARKER = "_SUCCESS"


def _to_struct_type(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame whose plan lets the optimizer eliminate joins against it."""
    null_exprs = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in _to_struct_type(schema)
    ]
    return spark.range(1).selectExpr(null_exprs).limit(0)


def _create_overwrite_writer(
    df: DataFrame, overwrite_mode: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    if partition_by:
        # Rebalance to avoid small files and split skewed partitions across tasks.
        df = df.hint("rebalance", *partition_by)
    return (
        df.write.mode("overwrite")
        .partitionBy(*partition_by)
        .option("partitionOverwriteMode", overwrite_mode)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


@dataclass(frozen=True)
class Folder:
    """A folder of Parquet tables.

    Incremental tables are written in numbered batches, `<name>.parquet/batch=<n>`. Rewriting a
    batch overwrites it, so an interrupted job can retry without duplicating rows.

    Other tables get a sibling `_<name>.unfinished` marker during writes, which makes reads fail.
    A `private` folder is only used by the job that writes it, so it skips these markers.
    """

    spark: SparkSession
    root: str
    private: bool = False

    def path(self, name: str, batch: int | None = None) -> str:
        table_path = f"{self.root}/{name}.parquet"
        return table_path if batch is None else f"{table_path}/{BATCH_COLUMN}={batch}"

    def child(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.root}/{name}", self.private)

    def encloses(self, other: Folder) -> bool:
        """Return whether `other` is this folder or is nested under it."""
        root_uri, other_uri = (
            filesystem.get_folder_uri(self.spark, folder.root)
            for folder in (self, other)
        )
        return other_uri.startswith(root_uri)

    def has(self, name: str, batch: int | None = None) -> bool:
        write_started = batch is None and self.is_unfinished(name)
        return write_started or filesystem.exists(self.spark, self.path(name, batch))

    def is_unfinished(self, name: str) -> bool:
        return not self.private and filesystem.exists(self.spark, self._marker(name))

    def require_finished(self, name: str) -> None:
        if self.is_unfinished(name):
            raise IncompleteTableError(
                f"{self.path(name)} is unfinished; run its job to the end first."
            )

    def mark_unfinished(self, *names: str) -> None:
        """Mark each table unreadable until it is overwritten, so readers never mix old and new data."""
        for name in () if self.private else names:
            filesystem.touch(self.spark, self._marker(name))

    def _writing(self, name: str) -> AbstractContextManager[None]:
        return (
            nullcontext()
            if self.private
            else filesystem.marked(self.spark, self._marker(name))
        )

    def _marker(self, name: str) -> str:
        return f"{self.root}/_{name}.unfinished"

    def is_complete(self, name: str, batch: int | None = None) -> bool:
        """Return whether the last write of a table or batch completed successfully."""
        has_success_marker = filesystem.exists(
            self.spark, f"{self.path(name, batch)}/{_SUCCESS_MARKER}"
        )
        return has_success_marker and not self.is_unfinished(name)

    def read(
        self,
        name: str,
        schema: str | StructType | None = None,
        batch: int | None = None,
    ) -> DataFrame:
        """Read a table or a single batch, selecting exactly the columns in `schema` if given."""
        self.require_finished(name)
        if schema is None:
            return self.spark.read.parquet(self.path(name, batch))
        target_schema = _to_struct_type(schema)
        df = self.spark.read.schema(target_schema).parquet(self.path(name, batch))
        return (
            df if df.columns == target_schema.names else df.select(target_schema.names)
        )

    def read_or_empty(self, name: str, schema: str | StructType) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read(name, schema)
            if self.has(name)
            else create_empty_df(self.spark, schema)
        )

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the written files."""
        with self._writing(name):
            _create_overwrite_writer(df, "static", partition_by).parquet(
                self.path(name)
            )
        log.info("Wrote %s", self.path(name))
        return self.read(name, df.schema)

    def set_aside(self, name: str, schema: str) -> DataFrame | None:
        """Back up a table for reading during an overwrite. Return None if it was never written.

        If the last overwrite was interrupted, return the backup taken before it.
        """
        backup_folder = self.child("_previous")
        if self.is_complete(name):
            return backup_folder.replace(name, self.read(name, schema))
        return (
            backup_folder.read(name, schema)
            if backup_folder.is_complete(name)
            else None
        )

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions present in `df`, using dynamic partition overwrite."""
        with self._writing(name):
            _create_overwrite_writer(df, "dynamic", partition_by).parquet(
                self.path(name)
            )

    def write_batch(self, name: str, batch: int, df: DataFrame) -> DataFrame:
        """Write one batch of an incremental table and return a DataFrame that reads it back."""
        _create_overwrite_writer(df, "static").parquet(self.path(name, batch))
        log.info("Wrote %s", self.path(name, batch))
        return self.read(name, df.schema, batch)

    def publish_batch(self, name: str, batch: int, df: DataFrame) -> None:
        """Like `write_batch`, but stage and rename a new batch so that streams see it atomically."""
        if self.has(name, batch):
            self.write_batch(name, batch, df)
            return
        staging_folder = self.child("_pending")
        staging_folder.write_batch(name, batch, df)
        filesystem.rename(
            self.spark, staging_folder.path(name, batch), self.path(name, batch)
        )

    def replace_batches(self, name: str, batch: int, df: DataFrame) -> None:
        """Overwrite an entire incremental table with a single batch."""
        batch_df = df.withColumn(BATCH_COLUMN, F.lit(batch))
        _create_overwrite_writer(batch_df, "static").partitionBy(BATCH_COLUMN).parquet(
            self.path(name)
        )
        filesystem.touch(self.spark, f"{self.path(name, batch)}/{_SUCCESS_MARKER}")

    def next_batch(self, name: str) -> int:
        """Return the next batch number to write, reusing the latest if that batch is incomplete."""
        entry_names = filesystem.list_entry_names(self.spark, self.path(name))
        partitions = [
            entry.partition("=")
            for entry in entry_names
            if not entry.startswith(("_", "."))
        ]
        if any(column != BATCH_COLUMN for column, _, _ in partitions):
            # Spark would read only the batch partitions and silently ignore the top-level files.
            raise ValueError(
                f"{self.path(name)} was not written in batches and cannot take one."
            )
        latest_batch = max((int(value) for _, _, value in partitions), default=0)
        return (
            latest_batch + 1 if self.is_complete(name, latest_batch) else latest_batch
        )

    def read_finished(self, name: str, schema: str) -> DataFrame:
        """Read a table. For incremental tables, exclude the latest batch if it is incomplete."""
        if not self.has(name, batch=0):
            return self.read(name, schema)
        return self.read_before(name, schema, self.next_batch(name))

    def read_before(self, name: str, schema: str, batch: int) -> DataFrame:
        """Read the batches of an incremental table that precede `batch`."""
        if batch == 0:
            return create_empty_df(self.spark, schema)
        df = self.read_or_empty(name, f"{schema}, {BATCH_COLUMN} bigint")
        return df.filter(F.col(BATCH_COLUMN) < batch).drop(BATCH_COLUMN)
