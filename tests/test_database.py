"""Test JDBC reads and writes against an in-memory Derby database in the Spark session's JVM."""

from __future__ import annotations

from contextlib import closing
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter

from tests.support import (
    to_multiset,
    make_landing_row,
    largest_partition_share,
    get_query_plan,
    write_tables,
)
from tillhouse.errors import IntegrityError
from tillhouse.plans.loads import find_new_loads
from tillhouse.plans.repair import repair_star
from tillhouse.plans.star import build_star_schema
from tillhouse.reports.leaders import top_products
from tillhouse.schema import LANDING_COLUMNS, LANDING_TABLE
from tillhouse.sources.database import Database, trial_database
from tillhouse.sources.tables import read_landing


@pytest.fixture
def database(spark):
    with trial_database(spark) as db:
        yield db


def execute(database: Database, *statements: str) -> None:
    with closing(
        database.spark._jvm.java.sql.DriverManager.getConnection(database.url)
    ) as connection:
        for statement in statements:
            connection.createStatement().execute(statement)


@pytest.mark.parametrize(
    "splits, parts", [({}, 8), ({"texts": ['"id" IS NULL', '"id" IS NOT NULL']}, 2)]
)
def test_string_only_table_is_read_in_parallel(spark, sample, database, splits, parts):
    source_df = (
        read_landing(spark, sample)
        .filter("load_id % 9 = 0")
        .select(*LANDING_COLUMNS[:8])
    )
    database.recreate("texts", source_df)
    result_df = replace(database, splits=splits).read("texts")
    assert (
        to_multiset(result_df) == to_multiset(source_df)
        and result_df.rdd.getNumPartitions() == parts
    )
    assert splits or largest_partition_share(result_df) < 0.2


def test_incremental_read_pushes_down_filter_and_prunes_columns(
    spark, tmp_path, database
):
    source = write_tables(
        tmp_path,
        raw_sales=[make_landing_row(load_id, id=str(load_id)) for load_id in (1, 2, 3)],
    )
    database.recreate(LANDING_TABLE, read_landing(spark, source))
    processed_loads_df = spark.sql("SELECT 1L AS load_id, 1L AS row_count")
    new_rows_df = find_new_loads(
        read_landing(spark, database), processed_loads_df
    ).rows.select("id")
    assert to_multiset(new_rows_df) == to_multiset([("2",), ("3",)])
    assert "*GreaterThanOrEqual(load_id,2)" in get_query_plan(new_rows_df)
    assert "struct<id:string>" in get_query_plan(new_rows_df)


def test_missing_column_raises_instead_of_returning_nulls(
    spark, awkward_tables, database
):
    renamed_df = read_landing(spark, awkward_tables).withColumnRenamed(
        "product_price", "price"
    )
    database.create_missing(LANDING_TABLE, renamed_df)
    with pytest.raises(ValueError, match="lacks the columns product_price"):
        read_landing(spark, database)


def test_existence_check_suppresses_only_missing_table_errors(database):
    assert not database.has("nothing") and not database.has("nowhere.nothing")
    with pytest.raises(Py4JJavaError, match="Syntax error"):
        database.has("not a name")


def test_marts_are_written_in_batches_without_transactions(
    spark, database, monkeypatch
):
    captured_options = {}
    original_method = DataFrameWriter.options

    def capture_options(writer, **options):
        captured_options.update(options)
        return original_method(writer, **options)

    monkeypatch.setattr(DataFrameWriter, "options", capture_options)
    database.recreate("numbers", spark.range(3))
    assert {
        "batchsize": "1000",
        "isolationLevel": "NONE",
    }.items() <= captured_options.items()


def simulate_insert_retries(monkeypatch, times: int) -> None:
    """Insert duplicate rows on the first `times` writes, like a task retried after committing."""
    original_write = Database._write
    remaining = [times]

    def write_with_duplicates(self, name, df, mode, *options):
        original_write(self, name, df, mode, *options)
        if remaining[0]:
            remaining[0] -= 1
            original_write(self, name, df.limit(3), "append")

    monkeypatch.setattr(Database, "_write", write_with_duplicates)


@pytest.mark.parametrize("load", [Database.fill, Database.recreate])
def test_reloads_table_when_task_retry_inserts_duplicates(
    spark, database, monkeypatch, load
):
    df = spark.range(20)
    database.create_missing("numbers", df)
    simulate_insert_retries(monkeypatch, times=1)
    load(database, "numbers", df)
    assert to_multiset(database.read("numbers")) == to_multiset(df)


def test_load_fails_on_persistent_row_count_mismatch(spark, database, monkeypatch):
    simulate_insert_retries(monkeypatch, times=99)
    with pytest.raises(IntegrityError, match="23 rows in place of 20"):
        database.recreate("numbers", spark.range(20))


def test_repr_hides_credentials(spark):
    # The URL and password are fake test values.
    database = Database(
        spark, "jdbc:example://host/shop?password=hunter2", {"password": "hunter2"}
    )
    assert "hunter2" not in repr(database)
