"""Merge newly landed sales into the stored star schema without a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import IntegrityError
from tillhouse.plans.growth import IncrementalStar
from tillhouse.plans.loads import LOADS_SCHEMA, find_new_loads
from tillhouse.quality.constraints import dangling_ids
from tillhouse.schema import FACT, STAR_SOURCE_COLUMNS, STAR_TABLES
from tillhouse.sources.folders import BATCH_COLUMN, Folder
from tillhouse.sources.scratch import resolve_output_folder
from tillhouse.sources.tables import (
    Source,
    StoredStar,
    materialize_if_jdbc,
    read_landing,
    require_no_path_overlap,
)
from tillhouse.warehouse.cleaning import parse_sales

MERGED_LOADS_TABLE = "merged_loads"

# These columns trace each merged sale to its landing row; they are null for pre-existing sales.
_LINEAGE_COLUMNS = {"load_id": "bigint", "id": "string"}


def merge_raw_into_warehouse(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    landing: Source | None = None,
) -> DataFrame:
    """Merge unprocessed loads into a copy of the star and return the added sales.

    The first run copies the star at `source`; later runs only append to the copy. Input is read
    from the landing table at `landing`, which defaults to `source`. Each sale's `stored_` ids show
    which of its dimension members existed before the first merge.
    """
    target = resolve_output_folder(spark, out_dir)
    require_no_path_overlap(source, target)
    star = IncrementalStar(target, keys_may_repeat=True)
    if star.next_batch() == 0:
        stored = dict(StoredStar(spark, source, reused=STAR_TABLES))
        null_lineage = {
            name: F.lit(None).cast(dtype) for name, dtype in _LINEAGE_COLUMNS.items()
        }
        star.start_from(stored | {FACT: stored[FACT].withColumns(null_lineage)})

    batch = star.next_batch()
    merged_loads = target.read_before(MERGED_LOADS_TABLE, LOADS_SCHEMA, batch)
    if pending := find_new_loads(read_landing(spark, landing or source), merged_loads):
        target.write_batch(MERGED_LOADS_TABLE, batch, pending.loads)
        raw_sales = materialize_if_jdbc(
            landing or source,
            pending.rows.select(*STAR_SOURCE_COLUMNS, *_LINEAGE_COLUMNS),
        )
        star.append(parse_sales(raw_sales), batch, keep=list(_LINEAGE_COLUMNS))
    _validate_foreign_keys(target, star.next_batch() - 1)
    return _get_added_sales(star)


def _validate_foreign_keys(target: Folder, batch: int) -> None:
    """Raise unless every foreign key in a merged batch's sales matches a dimension row."""
    if batch == 0:
        return
    tables = {table: target.read(table.name, table.schema) for table in FACT.parents}
    tables[FACT] = target.read(FACT.name, FACT.schema, batch)
    examples = dangling_ids(tables, {FACT: FACT.name}).take(5)
    if examples:
        raise IntegrityError(
            f"Merged sales refer to missing rows, for example {examples}"
        )


def _get_added_sales(star: IncrementalStar) -> DataFrame:
    lineage_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _LINEAGE_COLUMNS.items()
    )
    sales = star.folder.read(
        FACT.name, f"{FACT.schema}, {lineage_schema}, {BATCH_COLUMN} bigint"
    )
    free_ranges = star.noted_ranges(0)
    stored_ids = [
        F.when(
            ~F.col(table.key).between(
                free_ranges[table].first, free_ranges[table].last
            ),
            F.col(table.key),
        ).alias(f"stored_{table.key}")
        for table in FACT.parents
    ]
    added_sales = sales.filter(F.col(BATCH_COLUMN) > 0)
    return added_sales.select(
        "sale_id",
        *_LINEAGE_COLUMNS,
        "sale_date",
        "quantity",
        "total_price",
        *stored_ids,
    )
