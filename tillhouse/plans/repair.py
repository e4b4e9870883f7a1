"""Repair key violations in a stored star so it loads into a database that enforces constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.operators.stacking import union_all
from tillhouse.quality.constraints import clashing_rows, dangling_ids, validate_star
from tillhouse.schema import DATE, FACT, SURROGATE_KEY_TABLES, STAR_TABLES, Table
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import resolve_output_folder
from tillhouse.sources.tables import Source, Star, StoredStar, require_no_path_overlap

REPAIRS_TABLE = "star_repairs"
MERGED, ADDED = "merged", "added"

_TABLE_NAMES = {table: table.name for table in STAR_TABLES}


def repair_star(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write a copy of the star that satisfies all key constraints, and return the repair log.

    Rows that share a unique key are merged into the one with the smallest id, and foreign keys are
    remapped to it. An orphaned foreign key gets a placeholder row named `Missing <id>`, and missing
    sale dates are added to the date dimension. All sales and amounts are preserved.
    """
    stored = StoredStar(spark, source, reused=STAR_TABLES)
    target = resolve_output_folder(spark, out_dir)
    require_no_path_overlap(source, target)
    repairs = target.replace(REPAIRS_TABLE, _plan_repairs(stored))

    def write_table(table: Table) -> DataFrame:
        return target.replace(table.name, _apply_repairs(stored[table], table, repairs))

    target.mark_unfinished(*(table.name for table in STAR_TABLES))
    validate_star(run_concurrently(spark, write_table, STAR_TABLES))
    return repairs


def _plan_repairs(star: Star) -> DataFrame:
    duplicates = clashing_rows(star, _TABLE_NAMES).filter(
        F.col("row_id") != F.col("first_id")
    )
    table_by_key = F.create_map(
        [F.lit(name) for t in SURROGATE_KEY_TABLES for name in (t.key, t.name)]
    )
    sale_dates = star[FACT].select(F.col("sale_date").alias("date")).dropna().distinct()

    return union_all(
        [
            _to_repair_log(
                duplicates, F.col("table_name"), MERGED, "row_id", F.col("first_id")
            ),
            _to_repair_log(
                dangling_ids(star, _TABLE_NAMES),
                table_by_key[F.col("column_name")],
                ADDED,
                "missing_id",
            ),
            _to_repair_log(
                sale_dates.join(star[DATE], "date", "anti"),
                F.lit(DATE.name),
                ADDED,
                "date",
            ),
        ]
    )


def _to_repair_log(
    df: DataFrame,
    table_name: Column,
    repair_type: str,
    key_col: str,
    merged_into: Column | None = None,
) -> DataFrame:
    return df.select(
        table_name.alias("table_name"),
        F.lit(repair_type).alias("repair"),
        F.col(key_col).cast("string").alias("row_key"),
        F.lit(merged_into).cast("bigint").alias("merged_into"),
    )


def _apply_repairs(stored: DataFrame, table: Table, repairs: DataFrame) -> DataFrame:
    df = stored
    if table.unique:
        df = df.join(_filter_repairs(repairs, table, MERGED), table.key, "anti")
    for parent in table.parents:
        if parent.unique:
            df = skew_join(
                df, _filter_repairs(repairs, parent, MERGED), parent.key, census=stored
            )
            df = df.withColumn(parent.key, F.coalesce("merged_into", parent.key))
            df = df.drop("merged_into")
    if table is not FACT:
        df = df.unionByName(
            _build_placeholder_rows(repairs, table), allowMissingColumns=True
        )
    return df.select(stored.columns)


def _build_placeholder_rows(repairs: DataFrame, table: Table) -> DataFrame:
    missing_keys = _filter_repairs(repairs, table, ADDED).select(table.key)
    if table is DATE:
        return missing_keys.withColumns(
            {"month": F.month("date"), "year": F.year("date")}
        )
    return missing_keys.withColumn(
        table.natural_key[0], F.format_string("Missing %d", table.key)
    )


def _filter_repairs(repairs: DataFrame, table: Table, repair_type: str) -> DataFrame:
    """Filter the log by table and repair type, restoring the key column's name and data type."""
    table_repairs = repairs.filter(
        (F.col("table_name") == table.name) & (F.col("repair") == repair_type)
    )
    key_col = F.col("row_key").try_cast(table.types[table.key])
    return table_repairs.select(key_col.alias(table.key), "merged_into")
