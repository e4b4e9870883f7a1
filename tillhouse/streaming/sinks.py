"""Idempotent upserts into Parquet for streams, which may replay a batch."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.picking import get_top_n_per_group
from tillhouse.sources.folders import BATCH_COLUMN, Folder, create_empty_df


@dataclass(frozen=True)
class UpsertedTable:
    """A merge-on-read table in which each key's current row is the one written most recently.

    A batch writes only changed rows, so its cost doesn't grow with the table. Every
    `compact_every` batches, compaction rewrites all current rows to limit the versions a reader
    scans. Compaction alternates between two folders, so an interruption leaves the table intact.
    """

    name: str
    schema: str
    key: Sequence[str]
    compact_every: int = 32

    def read(self, folder: Folder) -> DataFrame:
        """Return the current rows as of the last fully written batch."""
        next_batch_id = max(
            self._turn(folder, generation).next_batch(self.name)
            for generation in (0, 1)
        )
        return self._current(self.versions(folder, next_batch_id))

    def versions(self, folder: Folder, batch_id: int) -> DataFrame:
        """Return current and superseded rows stored before `batch_id`, with their `batch` column."""
        schema = f"{self.schema}, {BATCH_COLUMN} bigint"
        if batch_id == 0:
            return create_empty_df(folder.spark, schema)
        stored_df = self._turn(folder, (batch_id - 1) // self.compact_every).read(
            self.name, schema
        )
        return stored_df.filter(F.col(BATCH_COLUMN) < batch_id)

    def upsert(self, folder: Folder, updates_df: DataFrame, batch_id: int) -> None:
        """Insert or replace one row per changed key. Batch ids must be sequential from 0."""
        generation, batches_since_compaction = divmod(batch_id, self.compact_every)
        active_folder = self._turn(folder, generation)
        if batches_since_compaction or batch_id == 0:
            active_folder.write_batch(self.name, batch_id, updates_df)
            return
        versions = self.versions(folder, batch_id).unionByName(
            updates_df.withColumn(BATCH_COLUMN, F.lit(batch_id))
        )
        active_folder.replace_batches(self.name, batch_id, self._current(versions))

    def _current(self, versions: DataFrame) -> DataFrame:
        return get_top_n_per_group(versions, self.key, [F.desc(BATCH_COLUMN)], 1).drop(
            BATCH_COLUMN, "rank"
        )

    def _turn(self, folder: Folder, generation: int) -> Folder:
        return folder.child(f"{self.name}.{generation % 2}")
