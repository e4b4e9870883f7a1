"""Refresh the monthly mart incrementally, without rescanning the stored sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.loads import LOADS_SCHEMA, find_new_loads
from tillhouse.schema import TOTAL_TYPE
from tillhouse.sources.folders import BATCH_COLUMN, Folder, create_empty_df
from tillhouse.sources.scratch import resolve_output_folder
from tillhouse.sources.tables import Source, StoredStar, read_landing
from tillhouse.warehouse.cleaning import parse_sales
from tillhouse.warehouse.marts import (
    compute_additive_totals,
    compute_daily_totals,
    compute_monthly_measures,
)

MART_TABLE = "mart_date"
TOTALS_TABLE = "mart_date_totals"
PROCESSED_LOADS_TABLE = "mart_date_loads"

_MONTH_KEY = ["year", "month"]
_TOTALS_SCHEMA = (
    f"year int, month int, revenue {TOTAL_TYPE}, priced_lines bigint, items bigint"
)
_MART_SCHEMA = f"year int, month int, total_revenue {TOTAL_TYPE}, avg_order_size double, total_items_sold bigint"


def refresh_mart_date(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    landing: Source | None = None,
) -> DataFrame:
    """Apply unprocessed loads to the monthly mart, overwriting only the affected partitions.

    The first run builds the mart from the star at `source`. Each batch's sums and counts are stored
    separately, and months are recomputed from them rather than incremented in place, so retrying a
    batch does not double count. Returns the mart, with `refreshed` true for the months that contain
    sales from the landing table.
    """
    target = resolve_output_folder(spark, out_dir)
    if target.next_batch(PROCESSED_LOADS_TABLE) == 0:
        daily_totals = compute_daily_totals(StoredStar(spark, source)).drop("sale_date")
        target.replace(
            MART_TABLE,
            compute_monthly_measures(target.write_batch(TOTALS_TABLE, 0, daily_totals)),
            _MONTH_KEY,
        )
        target.write_batch(
            PROCESSED_LOADS_TABLE, 0, create_empty_df(spark, LOADS_SCHEMA)
        )

    batch = target.next_batch(PROCESSED_LOADS_TABLE)
    processed_loads = target.read_before(PROCESSED_LOADS_TABLE, LOADS_SCHEMA, batch)
    if pending := find_new_loads(
        read_landing(spark, landing or source), processed_loads
    ):
        _apply_sales_batch(parse_sales(pending.rows), target, batch)
        target.write_batch(PROCESSED_LOADS_TABLE, batch, pending.loads)

    totals = target.read(TOTALS_TABLE, f"{_TOTALS_SCHEMA}, {BATCH_COLUMN} bigint")
    refresh_flags = totals.groupBy(_MONTH_KEY).agg(
        (F.max(BATCH_COLUMN) > 0).alias("refreshed")
    )
    return target.read(MART_TABLE, _MART_SCHEMA).join(refresh_flags, _MONTH_KEY)


def _apply_sales_batch(sales: DataFrame, target: Folder, batch: int) -> None:
    dated_sales = sales.dropna(subset="sale_date").withColumnRenamed(
        "sale_quantity", "quantity"
    )
    month_cols = [
        F.year("sale_date").alias("year"),
        F.month("sale_date").alias("month"),
    ]
    batch_totals = target.write_batch(
        TOTALS_TABLE, batch, compute_additive_totals(dated_sales, *month_cols)
    )
    all_totals = target.read_before(TOTALS_TABLE, _TOTALS_SCHEMA, batch + 1)
    target.replace_partitions(
        MART_TABLE,
        compute_monthly_measures(all_totals.join(batch_totals, _MONTH_KEY, "semi")),
        _MONTH_KEY,
    )
