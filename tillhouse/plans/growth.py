"""Append-only incremental loading of a star schema, preserving existing rows and ids."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.numbering import COMPACT_IDS, IdSpace
from tillhouse.operators.sizing import fits_broadcast
from tillhouse.operators.stacking import create_literal_df, union_all
from tillhouse.schema import FACT, LOAD_STAGES, SURROGATE_KEY_TABLES, STAR_TABLES, Table
from tillhouse.session import run_concurrently
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import passing_folder
from tillhouse.sources.tables import Star
from tillhouse.warehouse.dimensions import build_dimension_rows, members
from tillhouse.warehouse.facts import build_fact_rows
from tillhouse.warehouse.free_ids import find_free_id_ranges
from tillhouse.warehouse.links import (
    Resolver,
    make_join_resolver,
    build_key_lookup,
    deduplicate_key_lookup,
)

ID_RANGES_TABLE = "id_ranges"
_RANGES_SCHEMA = "table_name string, first bigint, last bigint"


@dataclass(frozen=True)
class IncrementalStar:
    """The ten star schema tables in a folder, each partitioned by batch.

    A batch writes its new dimension members first and its fact rows last, which commits it. It
    reads only earlier batches, so retrying it after an interruption produces the same rows.

    Set `keys_may_repeat` when starting from stored tables, which may have duplicate natural keys.
    """

    folder: Folder
    keys_may_repeat: bool = False

    def next_batch(self) -> int:
        return self.folder.next_batch(FACT.name)

    def start_from(self, stored: Star) -> None:
        """Write a copy of a stored star as the first batch."""
        self._note_ranges(0, find_free_id_ranges(stored, SURROGATE_KEY_TABLES))

        def copy_table(table: Table) -> None:
            self.folder.write_batch(table.name, 0, stored[table])

        run_concurrently(
            self.folder.spark,
            copy_table,
            [table for table in STAR_TABLES if table is not FACT],
        )
        copy_table(FACT)

    def append(self, sales: DataFrame, batch: int, keep: Sequence[str] = ()) -> None:
        """Insert new dimension members from typed sales, then one fact row per sale.

        The sales columns listed in `keep` are passed through to the fact table.
        """
        spark = self.folder.spark
        id_ranges = self._ranges_for(batch)
        self._note_ranges(batch, id_ranges)
        resolvers: dict[Table, Resolver] = {}

        with passing_folder(spark) as temp_folder:

            def append_dimension(table: Table) -> Resolver:
                incoming, existing = self._members(sales, table, batch, temp_folder)
                new_members = _join_on_natural_key(incoming, existing, table, "anti")
                dimension_df = build_dimension_rows(
                    new_members, table, resolvers, id_ranges.get(table)
                )
                inserted = self.folder.write_batch(table.name, batch, dimension_df)
                return make_join_resolver(
                    table, existing.unionByName(build_key_lookup(table, inserted))
                )

            for stage in LOAD_STAGES[:-1]:
                resolvers |= run_concurrently(spark, append_dimension, stage)
            fact_df = build_fact_rows(sales, resolvers, id_ranges[FACT], keep)
            self.folder.write_batch(FACT.name, batch, fact_df)

    def _members(
        self, sales: DataFrame, table: Table, batch: int, temp_folder: Folder
    ) -> tuple[DataFrame, DataFrame]:
        """Return the incoming members, and the existing natural keys with their smallest ids.

        A large dimension is first filtered to the members of this batch, so that a small batch
        scans it once and does not shuffle it.
        """
        incoming = members(sales, table)
        existing = build_key_lookup(
            table, self.folder.read_before(table.name, table.schema, batch)
        )
        if self.keys_may_repeat:
            existing = deduplicate_key_lookup(table, existing)
        if not fits_broadcast(existing):
            incoming = temp_folder.replace(f"{table.name}_found", incoming)
            existing = temp_folder.replace(
                f"{table.name}_known",
                _join_on_natural_key(existing, incoming, table, "semi"),
            )
        return incoming, existing

    def _ranges_for(self, batch: int) -> dict[Table, IdSpace]:
        """Compute the free id ranges for a batch, reading only the previous batch."""
        if batch == 0:
            return dict.fromkeys(SURROGATE_KEY_TABLES, COMPACT_IDS)
        assigned_ids = union_all(
            self.folder.read(table.name, table.schema, batch - 1).selectExpr(
                f"'{table.name}' AS table_name", f"{table.key} AS id"
            )
            for table in SURROGATE_KEY_TABLES
        )
        max_ids = dict(assigned_ids.groupBy("table_name").agg(F.max("id")).collect())
        return {
            table: ids.above(max_ids.get(table.name))
            for table, ids in self.noted_ranges(batch - 1).items()
        }

    def noted_ranges(self, batch: int) -> dict[Table, IdSpace]:
        """Read each table's free id range as recorded at the start of a batch."""
        rows = self.folder.read(ID_RANGES_TABLE, _RANGES_SCHEMA, batch).take(
            len(SURROGATE_KEY_TABLES)
        )
        ranges_by_name = {name: IdSpace(first, last) for name, first, last in rows}
        return {table: ranges_by_name[table.name] for table in SURROGATE_KEY_TABLES}

    def _note_ranges(self, batch: int, id_ranges: dict[Table, IdSpace]) -> None:
        rows = [(table.name, ids.first, ids.last) for table, ids in id_ranges.items()]
        ranges_df = create_literal_df(self.folder.spark, rows, _RANGES_SCHEMA)
        self.folder.write_batch(ID_RANGES_TABLE, batch, ranges_df)


def _join_on_natural_key(
    left: DataFrame, right: DataFrame, table: Table, how: str
) -> DataFrame:
    """Semi or anti join on the natural key, which is unique on both sides and so never skewed."""
    conditions = [left[name].eqNullSafe(right[name]) for name in table.source_key]
    return left.join(right, conditions, how)
