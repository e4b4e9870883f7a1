"""Tests for streams that are interrupted mid-batch and restarted with new input files."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path
from random import Random
from time import sleep

import pytest

from tests import awkward
from tests.support import (
    assert_matches_sql_definition,
    to_multiset,
    list_data_files,
    fetch_reference_rows,
    make_landing_row,
    simulate_interrupted_overwrite,
    stopping_at,
    write_parquet_file,
    write_tables,
)
from tillhouse.errors import IntegrityError
from tillhouse.operators.numbering import IdSpace
from tillhouse.operators.stacking import create_literal_df
from tillhouse.schema import FACT, SELLER
from tillhouse.sources.folders import Folder, create_empty_df
from tillhouse.streaming import loading, totals
from tillhouse.streaming.feeds import BACKLOG_BATCHES
from tillhouse.streaming.sinks import UpsertedTable

TABLES = awkward.tables()


def write_source_chunks(source: Path, table: str, *chunk_ids: int) -> str:
    """Split a table's rows randomly into four chunks and write the selected ones."""
    rows = Random(6).sample(TABLES[table], len(TABLES[table]))
    for chunk_id in chunk_ids:
        write_parquet_file(
            source / f"{table}.parquet" / f"{chunk_id}.parquet",
            table,
            rows[chunk_id::4],
        )
    return write_tables(source, wh_customer=TABLES["wh_customer"])


def delete_last_commit(out_dir: str) -> None:
    """Simulate each stream failing after writing a batch but before committing it."""
    for commits_dir in Path(out_dir).glob("_checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "job, write, table, definition",
    [
        (
            totals.stream_deduped_monthly_sales,
            "replace_batches",
            totals.MONTHLY_SALES.name,
            "deduped_monthly_sales",
        ),
        (
            totals.stream_load_quality,
            "replace",
            totals.LOAD_QUALITY_TABLE,
            "weekly_load_quality",
        ),
    ],
)
def test_aggregations_resume_from_saved_state(
    spark, tmp_path, out, job, write, table, definition
):
    source = write_source_chunks(tmp_path / "in", "raw_sales", 0, 1, 2)
    with stopping_at(write, table, skip=1, wreck=simulate_interrupted_overwrite(table)):
        job(spark, source, out)
    write_source_chunks(tmp_path / "in", "raw_sales", 3)
    assert_matches_sql_definition(job(spark, source, out), source, definition)


def test_single_file_source_is_split_into_micro_batches(spark, awkward_tables, out):
    original_conf = spark.conf.getAll
    totals.stream_load_quality(spark, awkward_tables, out)
    assert len(list(Path(out).glob("_checkpoints/*/commits/[0-9]*"))) == BACKLOG_BATCHES
    assert spark.conf.getAll == original_conf


def test_single_file_source_reads_appends_and_rejects_truncation(spark, tmp_path, out):
    for row_count in (2, 5, 5):
        source = write_tables(
            tmp_path / "in", raw_sales=[make_landing_row()] * row_count
        )
        weekly_df = totals.stream_load_quality(spark, source, out)
        assert_matches_sql_definition(weekly_df, source, "weekly_load_quality")
    with pytest.raises(IntegrityError, match="lost rows"):
        totals.stream_load_quality(
            spark, write_tables(tmp_path / "in", raw_sales=[make_landing_row()]), out
        )


def test_star_stream_rejects_star_written_by_another_job(spark, tmp_path, out):
    source = write_tables(tmp_path / "in", raw_sales=[make_landing_row()] * 5)
    Folder(spark, out).write_batch(FACT.name, 0, create_empty_df(spark, FACT.schema))
    with pytest.raises(ValueError, match="not grown by this stream"):
        loading.stream_star_load(spark, source, out)


def test_monthly_sales_ignore_replayed_batches_and_duplicate_files(
    spark, tmp_path, out
):
    source = write_source_chunks(tmp_path / "in", "raw_sales", 0, 1)
    expected = to_multiset(totals.stream_deduped_monthly_sales(spark, source, out))
    delete_last_commit(out)
    table_dir = tmp_path / "in" / "raw_sales.parquet"
    (table_dir / "again.parquet").write_bytes((table_dir / "0.parquet").read_bytes())
    assert (
        to_multiset(totals.stream_deduped_monthly_sales(spark, source, out)) == expected
    )


def test_daily_sales_resume_and_record_late_rows_exactly_once(spark, tmp_path, out):
    source = write_source_chunks(tmp_path / "in", "raw_sales", 0, 1, 2, 3)
    daily_table = totals.STORE_DAILY_SALES.name
    with stopping_at("write_batch", daily_table, skip=1):
        totals.stream_store_daily_sales(spark, source, out)
    totals.stream_store_daily_sales(spark, source, out)

    files_before = list_data_files(out)
    boundary_rows = [
        make_landing_row(load, store_name="Edge", sale_date="3/1/2024")
        for load in (68, 69)
    ]
    write_parquet_file(
        tmp_path / "in" / "raw_sales.parquet" / "edge.parquet",
        "raw_sales",
        boundary_rows,
    )
    daily_df = totals.stream_store_daily_sales(spark, source, out)

    assert_matches_sql_definition(daily_df, source, "store_daily_sales")
    assert daily_df.filter("store_name = 'Edge'").select(
        "sales", "late_sales"
    ).first() == (1, 1)
    changed_files = [
        str(path)
        for path in files_before ^ list_data_files(out)
        if f"{daily_table}.parquet" in path.parts
    ]
    assert to_multiset(spark.read.parquet(*changed_files).select("store_name")) == {
        ("Edge",): 1
    }
    expected_late_count = sum(
        row[-1] for row in fetch_reference_rows(source, "store_daily_sales")
    )
    assert (
        Folder(spark, out).read(totals.LATE_SALES_TABLE).count() == expected_late_count
    )


def test_upserted_table_recovers_from_interrupted_compaction(spark, out):
    table = UpsertedTable("stock", "item int, units int", ["item"], 2)
    folder = Folder(spark, out)
    expected = {}
    for batch_id in range(6):
        updates = {None: batch_id, batch_id % 4: batch_id}
        updates_df = create_literal_df(spark, updates.items(), table.schema)
        if batch_id == 4:
            with stopping_at(
                "replace_batches",
                table.name,
                wreck=simulate_interrupted_overwrite(table.name),
            ):
                table.upsert(folder, updates_df, batch_id)
            assert dict(table.read(folder).collect()) == expected
        table.upsert(folder, updates_df, batch_id)
        table.upsert(folder, updates_df, batch_id)
        expected |= updates
        assert to_multiset(table.read(folder)) == to_multiset(expected.items())
    assert table.versions(folder, 6).count() == len(expected) + len(updates)


def test_running_stream_processes_new_files(spark, tmp_path, out):
    source = write_source_chunks(tmp_path / "in", "raw_sales", 0)
    new_file = Path(
        write_source_chunks(tmp_path / "later", "raw_sales", 1),
        "raw_sales.parquet",
        "1.parquet",
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            totals.stream_load_quality, spark, source, out, every="1 second"
        )
        while not spark.streams.active and not future.done():
            sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            new_file.rename(Path(source, "raw_sales.parquet", new_file.name))
            while (
                query.isActive
                and not Path(out, "_checkpoints/windows/commits/1").exists()
            ):
                query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql_definition(future.result(), source, "weekly_load_quality")


def test_seller_ids_are_stable_across_restarts(spark, tmp_path, out):
    source = write_source_chunks(tmp_path / "in", "raw_sales", 0)
    initial_ids = to_multiset(
        loading.stream_upsert_sellers(spark, source, out).select("seller_id", "email")
    )
    write_source_chunks(tmp_path / "in", "raw_sales", 1, 2, 3)
    with stopping_at("write_batch", SELLER.name, skip=1):
        loading.stream_upsert_sellers(spark, source, out)
    sellers_df = loading.stream_upsert_sellers(spark, source, out)
    assert initial_ids <= to_multiset(sellers_df.select("seller_id", "email"))
    assert_matches_sql_definition(
        sellers_df.drop("seller_id"), source, "newest_sellers"
    )


def test_email_hash_collision_does_not_reuse_seller_id(spark):
    existing_df = create_empty_df(spark, f"{SELLER.schema}, loaded_at timestamp_ntz")

    def make_updates_df(*emails):
        rows = [{"email": email, "loaded_at": datetime(2024, 1, 1)} for email in emails]
        return spark.createDataFrame(rows, existing_df.drop("seller_id").schema)

    first_df = loading.upsert_sellers(
        existing_df, make_updates_df("m", "z"), IdSpace(slots=1)
    )
    second_df = loading.upsert_sellers(
        first_df, make_updates_df(None, "a", "z"), IdSpace(slots=1)
    )
    assert dict(second_df.select("email", "seller_id").collect()) == {
        "m": 1,
        "z": 2,
        None: 3,
        "a": 4,
    }
