"""Find unused surrogate key ranges in a star schema whose existing ids follow no known pattern."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import functions as F

from tillhouse.operators.numbering import MAX_ID, IdSpace
from tillhouse.operators.stacking import explode_records, union_all
from tillhouse.schema import SURROGATE_KEY_TABLES, Table
from tillhouse.sources.tables import Star

# Ids are aggregated in buckets of 2**54, so a table has at most 1,024 summary rows.
_ID_BUCKET_BITS = 54
_SUFFICIENT_FREE_IDS = 2**52


def find_free_id_ranges(star: Star, tables: Sequence[Table]) -> dict[Table, IdSpace]:
    """Return an id range for each table that no primary or foreign key uses.

    Orphaned foreign keys count as used, so a new dimension member cannot inherit a missing member's
    sales. The range is above all used ids or, if too few ids remain there, in the largest gap.
    """
    used_id_dfs = []
    for source_table in SURROGATE_KEY_TABLES:
        key_tables = [
            table for table in (source_table, *source_table.parents) if table in tables
        ]
        if key_tables and source_table in star:
            ids = explode_records(
                {"table": tables.index(t), "id": F.col(t.key)} for t in key_tables
            )
            used_id_dfs.append(star[source_table].select(ids))
    used_ranges = (
        union_all(used_id_dfs)
        .filter(F.col("id") > 0)
        .groupBy("table", F.shiftright("id", _ID_BUCKET_BITS))
        .agg(F.min("id").alias("low"), F.max("id").alias("high"))
        .collect()
    )
    return {
        table: _find_largest_gap(
            sorted(
                (row.low, row.high) for row in used_ranges if row.table == table_index
            )
        )
        for table_index, table in enumerate(tables)
    }


def _find_largest_gap(used_ranges: list[tuple[int, int]]) -> IdSpace:
    ranges_with_sentinels = [(0, 0), *used_ranges, (MAX_ID + 1, MAX_ID + 1)]
    gaps = [
        IdSpace(lower[1] + 1, upper[0] - 1)
        for lower, upper in pairwise(ranges_with_sentinels)
    ]
    if gaps[-1].last - gaps[-1].first >= _SUFFICIENT_FREE_IDS:
        return gaps[-1]
    return max(gaps, key=lambda gap: gap.last - gap.first)
