"""Tests for CSV ingestion, landing table cleaning and the full rebuild. All files are synthetic."""

from __future__ import annotations

import os
from datetime import datetime
from pathlib import Path
from random import Random

import pytest

from tests.support import (
    to_multiset,
    csv_text,
    make_csv_record,
    write_tables,
)
from tillhouse.plans import cleaning
from tillhouse.plans.rebuild import rebuild_warehouse_from_files
from tillhouse.quality.files import check_csv_files
from tillhouse.schema import TYPED_COLUMNS
from tillhouse.sources.folders import Folder
from tillhouse.sources.tables import read_landing
from tillhouse.streaming.loading import stream_csv_landing, stream_upsert_sellers

CSV_FRAGMENTS = [
    *"ab ,\"\n\r\\#\t'\x00\x01",
    "\r\n",
    "\u00e9",
    "\ufeff",
    "\U0001f43e",
    "null",
]


def write_inbox_file(inbox: Path, name: str, text: str) -> Path:
    path = inbox / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return path


def make_csv_with_ids(*ids: int) -> str:
    return csv_text(make_csv_record(id=str(record_id)) for record_id in ids)


def read_landing_ids(spark, output_dir: str) -> list[int]:
    return sorted(int(row.id) for row in read_landing(spark, output_dir).collect())


def test_quarantine_keeps_invalid_rows_raw_and_casts_accepted_rows(
    spark, awkward_tables, out
):
    cleaning.quarantine_raw_sales(spark, awkward_tables, out)
    raw_df = read_landing(spark, awkward_tables)
    accepted_df = Folder(spark, out).read(cleaning.ACCEPTED_TABLE)
    quarantined_df = (
        Folder(spark, out).read(cleaning.QUARANTINE_TABLE).select(raw_df.columns)
    )
    assert TYPED_COLUMNS.items() <= dict(accepted_df.dtypes).items()
    assert to_multiset(quarantined_df) <= to_multiset(raw_df)
    uncast_columns = [name for name in raw_df.columns if name not in TYPED_COLUMNS]
    output_rows = to_multiset(accepted_df.select(uncast_columns)) + to_multiset(
        quarantined_df.select(uncast_columns)
    )
    assert output_rows == to_multiset(raw_df.select(uncast_columns))


def test_deduplication_writes_landing_table_without_duplicates(
    spark, awkward_tables, out
):
    first_pass_df = cleaning.drop_resent_rows(spark, awkward_tables, out)
    second_pass_df = cleaning.drop_resent_rows(spark, out)
    assert to_multiset(second_pass_df.drop("copies")) == to_multiset(
        first_pass_df.drop("copies")
    )
    assert {row.copies for row in second_pass_df.collect()} == {1}


def test_deduplication_keeps_earliest_row_and_breaks_ties_by_lowest_load_id(
    spark, tmp_path
):
    early = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    late = datetime(1970, 1, 1)
    loads_by_key = {
        "by time": [(2**63 - 1, early), (-(2**63), late), (0, datetime.max)],
        "by load": [(-5, datetime.max), (-6, datetime.max), (3, datetime.max)],
    }
    rows = [
        {"id": key, "load_id": load_id, "loaded_at": ts}
        for key in loads_by_key
        for load_id, ts in loads_by_key[key]
    ]
    deduplicated_df = cleaning.drop_resent_rows(
        spark, write_tables(tmp_path, raw_sales=rows)
    )
    assert to_multiset(deduplicated_df.select("id", "first_load_id")) == to_multiset(
        [("by time", 2**63 - 1), ("by load", -6)]
    )
