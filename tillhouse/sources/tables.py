"""Read the landing and star schema tables from a folder or database with their declared types."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import (
    ARCHIVE_SCHEMA,
    ARCHIVE_TABLE,
    JOURNAL_TABLE,
    LANDING_SCHEMA,
    LANDING_TABLE,
    STAR_TABLES,
    Table,
)
from tillhouse.sources.database import Database
from tillhouse.sources.folders import Folder, create_empty_df
from tillhouse.sources.scratch import materialize

Source = str | Folder | Database
Star = Mapping[Table, DataFrame]


def open_store(spark: SparkSession, source: Source) -> Folder | Database:
    """Wrap a path in a `Folder`, or return the given folder or database unchanged."""
    return (
        source if isinstance(source, (Folder, Database)) else Folder(spark, str(source))
    )


def require_no_path_overlap(source: Source, target: Folder) -> None:
    """Raise `ValueError` if writing to `target` would overwrite the job's input tables."""
    store = open_store(target.spark, source)
    if isinstance(store, Folder) and store.encloses(target) and target.encloses(store):
        raise ValueError(f"This job would overwrite its own input in {target.root}.")


def _read_table(
    store: Folder | Database,
    name: str,
    schema: str,
    optional_columns: Collection[str] = (),
) -> DataFrame:
    if isinstance(store, Database):
        return store.read(name, schema, optional_columns)
    return store.read_finished(name, schema)


def materialize_if_jdbc(source: Source, df: DataFrame) -> DataFrame:
    """Materialize `df` if its source is a database, so repeated scans don't query it again."""
    return materialize(df) if isinstance(source, Database) else df


def read_landing(spark: SparkSession, source: Source) -> DataFrame:
    """Read the raw sale lines: 50 string columns, plus load metadata where available."""
    return _read_table(
        open_store(spark, source),
        LANDING_TABLE,
        LANDING_SCHEMA,
        ("load_id", "loaded_at"),
    )


def read_journal(spark: SparkSession, source: Source) -> DataFrame:
    """Read the load timestamp of each purged row. The result is empty if there is no journal."""
    store = open_store(spark, source)
    schema = "loaded_at timestamp_ntz"
    if not store.has(JOURNAL_TABLE):
        return create_empty_df(spark, schema)
    return _read_table(store, JOURNAL_TABLE, schema)


def read_archive(spark: SparkSession, source: Source) -> DataFrame:
    """Read the archive table, which has one row per CSV file with its full contents."""
    return _read_table(open_store(spark, source), ARCHIVE_TABLE, ARCHIVE_SCHEMA)


class StoredStar(Mapping[Table, DataFrame]):
    """Mapping of a source's star schema tables, stored under their build or export names.

    Tables are opened lazily. For a database, each scan pushes down its filters and column
    selection, except for the `reused` tables, which are fetched in full once and materialized.
    """

    def __init__(
        self, spark: SparkSession, source: Source, reused: Collection[Table] = ()
    ):
        self.store = open_store(spark, source)
        self._reused = reused
        self._opened: dict[Table, DataFrame] = {}
        self._opening = Lock()

    def name_of(self, table: Table) -> str:
        return table.name if self.store.has(table.name) else table.stored_name

    def __getitem__(self, table: Table) -> DataFrame:
        with self._opening:
            if table not in self._opened:
                df = _read_table(self.store, self.name_of(table), table.schema)
                is_reused = table in self._reused
                self._opened[table] = (
                    materialize_if_jdbc(self.store, df) if is_reused else df
                )
            return self._opened[table]

    def __contains__(self, table: object) -> bool:
        return isinstance(table, Table) and self.store.has(self.name_of(table))

    def __iter__(self) -> Iterator[Table]:
        return (table for table in STAR_TABLES if table in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)
