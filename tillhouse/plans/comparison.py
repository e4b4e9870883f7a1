"""Compare stored dimension members and their ids with a rebuild from the landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.operators.stacking import union_all
from tillhouse.plans.star import read_typed_sales, write_star
from tillhouse.schema import FACT, Table
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize, resolve_output_folder
from tillhouse.sources.tables import Source, Star, StoredStar, require_no_path_overlap
from tillhouse.warehouse.dimensions import filter_sales_with_member
from tillhouse.warehouse.links import build_key_lookup

ID_MAP_TABLE = "dimension_id_map"


def diff_rebuilt_dimensions(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    landing: Source | None = None,
) -> DataFrame:
    """Rebuild the fact table's five dimensions in a separate folder and map old ids to new ones.

    The mapping has one row per stored member (`kept` or `dropped`) and per new member (`added`),
    with counts of the stored sales and landing rows that reference it. Input is read from the
    landing table at `landing`, which defaults to `source`.
    """
    stored = StoredStar(spark, source)
    target = resolve_output_folder(spark, out_dir)
    require_no_path_overlap(source, target)
    sales = read_typed_sales(spark, landing or source, FACT.parents)
    rebuilt = write_star(sales, target, FACT.parents)
    diffs = run_concurrently(
        spark, lambda t: _diff_dimension(t, stored, rebuilt[t], sales), FACT.parents
    )
    return target.replace(ID_MAP_TABLE, union_all(diffs.values()))


def _diff_dimension(
    table: Table, stored: Star, rebuilt: DataFrame, sales: DataFrame
) -> DataFrame:
    join_keys = table.source_key
    landing_counts = (
        filter_sales_with_member(sales, table)
        .groupBy(join_keys)
        .agg(F.count("*").alias("landed_rows"))
    )
    new_ids = build_key_lookup(table, rebuilt).withColumnRenamed(
        table.key, "rebuilt_id"
    )
    new_ids = materialize(
        skew_join(landing_counts, new_ids, join_keys, null_safe=True, census=new_ids)
    )
    sales_counts = (
        stored[FACT].groupBy(table.key).agg(F.count("*").alias("stored_sales"))
    )
    old_ids = build_key_lookup(table, stored[table])

    existing = skew_join(
        old_ids.join(sales_counts, table.key, "left"),
        new_ids,
        join_keys,
        null_safe=True,
        census=old_ids,
    )
    added = skew_join(
        new_ids, old_ids.select(join_keys).distinct(), join_keys, "anti", null_safe=True
    )
    outcome = F.when(F.isnull(table.key), "added").when(
        F.isnull("rebuilt_id"), "dropped"
    )
    label_col = table.sources["email"] if "email" in table.natural_key else join_keys[0]
    return existing.unionByName(added, allowMissingColumns=True).select(
        F.lit(table.name.removeprefix("dim_")).alias("dimension"),
        outcome.otherwise("kept").alias("outcome"),
        F.col(label_col).alias("label"),
        F.col(table.key).alias("stored_id"),
        "rebuilt_id",
        *[
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("stored_sales", "landed_rows")
        ],
    )
