"""Streaming aggregations that maintain running totals.

No job sets a watermark: a sale counts however late it is, and no row's date can cause another to be
dropped, so the result doesn't depend on row order or batch boundaries.

Each job processes the available input and returns its table, or runs indefinitely if `every` is
set (such as "1 minute"). Restarting with the same `out_dir` resumes from the checkpoint.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.hashing import fingerprint
from tillhouse.functions.measures import money_sum, safe_divide
from tillhouse.functions.parsing import parse_as
from tillhouse.schema import CUSTOMER, FACT, LANDING_COLUMNS, TOTAL_TYPE, TYPED_COLUMNS
from tillhouse.sources.scratch import resolve_output_folder, passing_folder
from tillhouse.sources.tables import StoredStar
from tillhouse.streaming.feeds import (
    use_large_state_settings,
    run_streams,
    use_small_state_settings,
    read_landing_stream,
    read_table_stream,
)
from tillhouse.streaming.sinks import UpsertedTable
from tillhouse.warehouse import marts
from tillhouse.warehouse.cleaning import parse_sales

GRACE_DAYS = 7
QUALITY_WINDOW_DAYS = 7

CUSTOMER_MART = UpsertedTable(
    "mart_customer",
    "customer_id bigint, first_name string, last_name string, country string,"
    f" total_spent {TOTAL_TYPE}, avg_check double, purchases_count bigint",
    key=["customer_id"],
)
STORE_DAILY_SALES = UpsertedTable(
    "store_daily_sales",
    "store_name string, store_location string, sale_date date,"
    f" sales bigint, revenue {TOTAL_TYPE}, late_sales bigint",
    key=["store_name", "store_location", "sale_date"],
)
# Fully rewritten by every batch, so `versions` returns only current rows.
MONTHLY_SALES = UpsertedTable(
    "monthly_sales",
    f"year int, month int, sales bigint, total_revenue {TOTAL_TYPE}, avg_order_size double,"
    " total_items_sold bigint, priced_sales bigint",
    key=["year", "month"],
    compact_every=1,
)
LATE_SALES_TABLE = "late_sales"
LOAD_QUALITY_TABLE = "load_quality"

_NULL_CHECK_COLUMNS = {
    "no_date": "sale_date",
    "no_quantity": "sale_quantity",
    "no_price": "product_price",
}


def stream_mart_customer(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the customer mart from the sales stream and return it."""
    target = resolve_output_folder(spark, out_dir)
    star = StoredStar(spark, source)

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        # State is committed only if the whole batch is consumed, which a join doesn't guarantee.
        with passing_folder(spark) as temp_folder:
            customers = StoredStar(spark, source)[CUSTOMER]
            enriched_df = marts.with_customer_details(
                temp_folder.replace("changed", updates_df), customers
            )
            CUSTOMER_MART.upsert(target, enriched_df, batch_id)

    sales = read_table_stream(
        star.store, star.name_of(FACT), FACT.schema, target, every
    )
    spending = marts.aggregate_customer_spending(
        sales.filter(F.col("customer_id").isNotNull())
    )
    writer = spending.writeStream.outputMode("update").foreachBatch(upsert_batch)
    run_streams(target, every, use_large_state_settings(spark), customers=writer)
    return CUSTOMER_MART.read(target)


def stream_store_daily_sales(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Aggregate the landing stream into daily sales per store and return the totals.

    A row loaded more than a week after its sale date is counted as late, excluded from revenue and
    written to the side table `late_sales`.
    """
    target = resolve_output_folder(spark, out_dir)
    landing_df = read_landing_stream(source, target, every)
    sales = parse_sales(landing_df).dropna(subset=["store_name", "sale_date"])
    is_late = F.datediff(F.col("loaded_at").cast("date"), "sale_date") > GRACE_DAYS
    daily_totals = sales.groupBy(*STORE_DAILY_SALES.key).agg(
        F.count_if(~is_late).alias("sales"),
        money_sum(F.when(~is_late, F.col("total_price"))).alias("revenue"),
        F.count_if(is_late).alias("late_sales"),
    )
    upsert_batch = partial(STORE_DAILY_SALES.upsert, target)
    run_streams(
        target,
        every,
        use_large_state_settings(spark),
        daily=daily_totals.writeStream.outputMode("update").foreachBatch(upsert_batch),
        late=sales.filter(is_late)
        .writeStream.format("parquet")
        .options(path=target.path(LATE_SALES_TABLE)),
    )
    return STORE_DAILY_SALES.read(target)


def stream_deduped_monthly_sales(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate the landing stream, aggregate it into monthly sales and return the totals.

    Rows that match on all 50 columns are duplicates, however far apart they arrive. The state
    store holds a 32-byte fingerprint of each sale instead of the raw row.
    """
    target = resolve_output_folder(spark, out_dir)
    landing_df = read_landing_stream(source, target, every)
    sales = (
        parse_sales(landing_df.withColumn("content", fingerprint(LANDING_COLUMNS)))
        .select("content", "sale_date", "sale_quantity", "total_price")
        .filter(F.col("sale_date").isNotNull())
    )

    def upsert_batch(new_sales: DataFrame, batch_id: int) -> None:
        monthly_totals = _update_monthly_totals(
            MONTHLY_SALES.versions(target, batch_id), new_sales
        )
        MONTHLY_SALES.upsert(target, monthly_totals, batch_id)

    writer = (
        deduplicate_stream(sales)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
    )
    run_streams(target, every, use_large_state_settings(spark), months=writer)
    return MONTHLY_SALES.read(target).drop("priced_sales")


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update mode.

    `dropDuplicates` would send every duplicate of a row to one task. Partial aggregation combines
    them before the shuffle. A row is new if it has been seen with only one batch timestamp.
    """
    grouped = stream.withColumn("_batch_time", F.current_timestamp()).groupBy(
        stream.columns
    )
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    return grouped.agg(is_new).filter(F.col("_is_new")).drop("_is_new")


def _update_monthly_totals(monthly_totals: DataFrame, sales: DataFrame) -> DataFrame:
    increments = sales.select(
        F.year("sale_date").alias("year"),
        F.month("sale_date").alias("month"),
        F.lit(1).alias("sales"),
        F.col("total_price").alias("total_revenue"),
        F.col("sale_quantity").alias("total_items_sold"),
        F.col("total_price").isNotNull().cast("int").alias("priced_sales"),
    )
    return (
        monthly_totals.select(increments.columns)
        .unionByName(increments)
        .groupBy("year", "month")
        .agg(
            F.sum("sales").alias("sales"),
            money_sum("total_revenue").alias("total_revenue"),
            safe_divide(F.sum("total_revenue"), F.sum("priced_sales")).alias(
                "avg_order_size"
            ),
            F.sum("total_items_sold").alias("total_items_sold"),
            F.sum("priced_sales").alias("priced_sales"),
        )
    )


def stream_load_quality(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Track the share of rows without a valid date, quantity or price per 7-day sliding window.

    A window starts on every calendar day of `loaded_at`, regardless of the session time zone. The
    stream counts each row once, by load date, and each batch rolls those few counts up into windows.
    """
    target = resolve_output_folder(spark, out_dir)
    null_flags = [
        parse_as(F.col(c), TYPED_COLUMNS[c]).isNull().alias(flag)
        for flag, c in _NULL_CHECK_COLUMNS.items()
    ]
    daily_counts = (
        read_landing_stream(source, target, every, list(_NULL_CHECK_COLUMNS.values()))
        .select(F.col("loaded_at").cast("date").alias("day"), *null_flags)
        .groupBy("day", *_NULL_CHECK_COLUMNS)
        .count()
    )

    def overwrite_metrics(batch_df: DataFrame, batch_id: int) -> None:
        target.replace(LOAD_QUALITY_TABLE, _aggregate_sliding_windows(batch_df))

    writer = daily_counts.writeStream.outputMode("complete").foreachBatch(
        overwrite_metrics
    )
    run_streams(target, every, use_small_state_settings(spark), windows=writer)
    return target.read_or_empty(
        LOAD_QUALITY_TABLE, _aggregate_sliding_windows(daily_counts).schema
    )


def _aggregate_sliding_windows(daily_counts: DataFrame) -> DataFrame:
    window_starts = F.array(
        [F.date_sub("day", offset) for offset in range(QUALITY_WINDOW_DAYS)]
    )
    count = F.col("count")
    return (
        daily_counts.withColumn("window_start", F.explode(window_starts))
        .groupBy("window_start")
        .agg(
            F.sum(count).alias("row_count"),
            *[
                F.sum(count * F.col(flag).cast("int")).alias(flag)
                for flag in _NULL_CHECK_COLUMNS
            ],
            (
                F.sum(count * F.greatest(*_NULL_CHECK_COLUMNS).cast("int"))
                / F.sum(count)
            ).alias("unusable_share"),
        )
    )
