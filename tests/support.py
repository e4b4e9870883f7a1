"""Helpers for writing small test tables, running reference SQL on them, and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.definitions import load_sql_definition
from tillhouse.schema import (
    ARCHIVE_SCHEMA,
    ARCHIVE_TABLE,
    JOURNAL_TABLE,
    LANDING_COLUMNS,
    LANDING_SCHEMA,
    LANDING_TABLE,
    LOAD_METADATA_SCHEMA,
    STAR_TABLES,
)
from tillhouse.sources.folders import Folder

TABLE_SCHEMAS = {
    LANDING_TABLE: LANDING_SCHEMA,
    ARCHIVE_TABLE: ARCHIVE_SCHEMA,
    JOURNAL_TABLE: LOAD_METADATA_SCHEMA,
} | {table.stored_name: table.schema for table in STAR_TABLES}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(3,2)": pa.decimal128(3, 2),
}


class SimulatedFailure(Exception):
    """Raised to simulate a failure partway through a job."""


def write_parquet_file(path: Path, table: str, rows: list[dict]) -> None:
    """Write one Parquet file with the table's schema. Columns missing from a row are null."""
    columns = (column.split(" ") for column in TABLE_SCHEMAS[table].split(", "))
    schema = pa.schema(
        [(name.strip("`"), _ARROW_TYPES[dtype]) for name, dtype in columns]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    for name, rows in tables.items():
        write_parquet_file(folder / f"{name}.parquet", name, rows)
    return str(folder)


def make_landing_row(load: int = 1, **values) -> dict:
    """Build a landing table row. Load n is timestamped 02:00 on the n-th day of 2024."""
    return {
        "load_id": load,
        "loaded_at": datetime(2023, 12, 31, 2) + timedelta(days=load),
    } | values


def csv_text(
    records: Iterable[Iterable[str | None]],
    line_ending: str = "\n",
    quote_all: bool = False,
) -> str:
    """Build CSV text from the landing header and the records, each followed by `line_ending`."""

    def format_field(value: str | None) -> str:
        if value is None:
            return ""
        needs_quotes = (
            quote_all or value == "" or any(char in value for char in ',"\r\n')
        )
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    return "".join(
        ",".join(map(format_field, record)) + line_ending
        for record in [LANDING_COLUMNS, *records]
    )


def make_csv_record(**values: str | None) -> tuple[str | None, ...]:
    return tuple(values.get(name) for name in LANDING_COLUMNS)


def run_duckdb_query(folder: str, query: str) -> duckdb.DuckDBPyConnection:
    """Run a DuckDB query against the Parquet tables in a folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "**" / "*.parquet" if path.is_dir() else path
        scan = f"read_parquet('{files}', hive_partitioning = false)"
        connection.execute(f"CREATE VIEW {path.stem} AS FROM {scan}")
    return connection.execute(query)


def fetch_reference_rows(folder: str, name: str) -> list[tuple]:
    return run_duckdb_query(folder, load_sql_definition(name)).fetchall()


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, with a small tolerance for floats."""

    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, abs=1e-12)
            if isinstance(value, float)
            else value
        )

    actual_rows, expected_rows = (
        sorted(to_multiset(rows).elements(), key=sort_key)
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or actual_row == tuple(
            map(approx_if_float, expected_row)
        )


def assert_matches_sql_definition(result_df: DataFrame, folder: str, name: str) -> None:
    expected = run_duckdb_query(folder, load_sql_definition(name))
    assert result_df.columns == [column[0] for column in expected.description]
    assert_same_rows(result_df, expected.fetchall())


def assert_unique_key(df: DataFrame, column: str) -> None:
    row_count, distinct_count = df.agg(F.count("*"), F.count_distinct(column)).first()
    assert row_count == distinct_count


def get_query_plan(df: DataFrame) -> str:
    """Return the output of `explain("formatted")` in a thread-safe way."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def largest_partition_share(df: DataFrame) -> float:
    sizes = Counter(row[-1] for row in df.select("*", F.spark_partition_id()).collect())
    return max(sizes.values()) / sizes.total()


def list_data_files(folder: str) -> set[Path]:
    return {path for path in Path(folder).rglob("*.parquet") if path.is_file()}


@contextmanager
def settings(spark, values: Mapping[str, str]):
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def simulate_interrupted_overwrite(table: str) -> Callable[[Folder], None]:
    """Return a callback that deletes a table's files, as an interrupted overwrite would."""

    def delete_table_files(folder: Folder) -> None:
        for path in Path(folder.path(table)).rglob("*"):
            if path.is_file():
                path.unlink()

    return delete_table_files


@contextmanager
def stopping_at(method: str, table: str, skip: int = 0, wreck=lambda folder: None):
    """Inject a failure before `Folder.<method>` writes `table`; expect the block to raise.

    The first `skip` matching writes succeed. The `wreck` callback simulates a partial write.
    """
    original_method = getattr(Folder, method)
    calls = []

    def write_or_fail(folder, name, *args, **kwargs):
        if name == table:
            calls.append(name)
            if len(calls) > skip:
                wreck(folder)
                raise SimulatedFailure("stopped on purpose")
        return original_method(folder, name, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, method, write_or_fail)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
