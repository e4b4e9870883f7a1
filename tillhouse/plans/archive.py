"""Archive old sales into a self-contained star schema."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import IntegrityError
from tillhouse.functions.measures import money_sum
from tillhouse.operators.stacking import union_all
from tillhouse.schema import DATE, FACT, LOAD_STAGES, STAR_TABLES, Table
from tillhouse.session import run_concurrently
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import resolve_output_folder
from tillhouse.sources.tables import Source, Star, StoredStar, require_no_path_overlap


def archive_old_sales(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    cutoff: str = "2022-01-01",
) -> DataFrame:
    """Split the star by date into `archive` and `active` stars; return a summary row per table.

    Sales before `cutoff` go to the archive, with exactly the dimension rows they reference. The
    active star keeps everything else, including undated sales, and drops only the archived
    dimension rows that it no longer references. The star at `source` is not modified.
    """
    stored = StoredStar(spark, source, reused=STAR_TABLES)
    target = resolve_output_folder(spark, out_dir)
    folders = {name: target.child(name) for name in ("archive", "active")}
    for folder in folders.values():
        require_no_path_overlap(source, folder)
    for folder in folders.values():
        folder.mark_unfinished(*map(stored.name_of, STAR_TABLES))

    before_cutoff = (F.col("sale_date") < date.fromisoformat(cutoff)).eqNullSafe(True)
    archive = _write_star(
        stored, stored[FACT].filter(before_cutoff), folders["archive"], stored
    )
    active = _write_star(
        stored, stored[FACT].filter(~before_cutoff), folders["active"], archive
    )
    _validate_split(stored, archive, active)

    def summarize_table(name: str, star: Star, table: Table) -> DataFrame:
        id_col = F.lit(None) if table is DATE else F.col(table.key)
        return star[table].agg(
            F.lit(name).alias("star"),
            F.lit(stored.name_of(table)).alias("table_name"),
            F.count("*").alias("row_count"),
            F.sum(id_col.cast("decimal(38,0)")).alias("id_sum"),
            money_sum("total_price" if table is FACT else F.lit(None)).alias(
                "total_revenue"
            ),
        )

    stars = zip(folders, (archive, active))
    return union_all(
        summarize_table(name, star, table)
        for name, star in stars
        for table in STAR_TABLES
    )


def _write_star(
    stored: StoredStar, sales: DataFrame, folder: Folder, prunable: Star
) -> Star:
    """Write `sales` and the stored dimensions, excluding unreferenced rows found in `prunable`."""
    written: dict[Table, DataFrame] = {}

    def write_table(table: Table) -> DataFrame:
        if table is FACT:
            return folder.replace(stored.name_of(table), sales)
        unused_keys = (
            prunable[table]
            .select(table.key)
            .join(_get_referenced_keys(written, table), table.key, "anti")
        )
        return folder.replace(
            stored.name_of(table), stored[table].join(unused_keys, table.key, "anti")
        )

    for stage in reversed(LOAD_STAGES):
        written |= run_concurrently(folder.spark, write_table, stage)
    return written


def _get_referenced_keys(star: Star, dimension: Table) -> DataFrame:
    """Return the distinct keys of a dimension that are referenced within the star."""
    if dimension is DATE:
        return star[FACT].select(F.col("sale_date").alias(DATE.key)).distinct()
    (child_table,) = (table for table in STAR_TABLES if dimension in table.parents)
    return star[child_table].select(dimension.key).distinct()


def _validate_split(stored: Star, *stars: Star) -> None:
    """Raise unless each sale is in exactly one star and the split orphaned no foreign key."""

    def find_violations() -> Iterator[DataFrame]:
        signed_counts = [stored[FACT].selectExpr("sale_id", "-1 AS times")]
        signed_counts += [
            star[FACT].selectExpr("sale_id", "1 AS times") for star in stars
        ]
        mismatched = (
            union_all(signed_counts)
            .groupBy("sale_id")
            .agg(F.sum("times").alias("off"))
            .filter("off <> 0")
        )
        yield mismatched.selectExpr("concat('sale ', sale_id) AS fault")
        for star in stars:
            for table in (table for table in STAR_TABLES if table is not FACT):
                orphan_keys = _get_referenced_keys(star, table).join(
                    star[table], table.key, "anti"
                )
                new_orphan_keys = orphan_keys.join(stored[table], table.key, "semi")
                yield new_orphan_keys.selectExpr(
                    f"concat('{table.name} ', `{table.key}`) AS fault"
                )

    if examples := union_all(find_violations()).take(5):
        raise IntegrityError(f"The split lost or doubled rows, for example {examples}")
