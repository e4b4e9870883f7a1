"""Single-pass estimates of non-additive metrics using mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import SKETCH_BITS, sum_counts
from tillhouse.operators.stacking import append_null_row
from tillhouse.schema import FACT, STORE
from tillhouse.sources.tables import Source, StoredStar

# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
PERCENTILES = (50, 90, 99)

# Tracking this many keys keeps the count error below 0.1% of all rows.
TRACKED_KEYS = 4000
# Sketches are merged in this many groups first, so no task has to merge one per input split.
MERGE_GROUPS = 256


def approx_distinct_buyers(spark: SparkSession, source: Source) -> DataFrame:
    """Count sales and estimate distinct buyers per store and month, per store, per month and overall."""
    sketches = (
        StoredStar(spark, source)[FACT]
        .dropna(subset=["customer_id", "store_id", "sale_date"])
        .groupBy("store_id", F.trunc("sale_date", "month").alias("sale_month"))
        .agg(
            F.count("*").alias("sales"),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"),
        )
    )
    return (
        append_null_row(sketches)
        .cube("store_id", "sale_month")
        .agg(
            sum_counts("sales").alias("sales"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
            (F.grouping("store_id") + F.grouping("sale_month") == 2).alias("overall"),
        )
        .filter(F.col("overall") | (F.col("sales") > 0))
        .drop("overall")
    )


def approx_check_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate median and upper-percentile sale amounts per store, to show skew the mean hides."""
    star = StoredStar(spark, source)
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    stores = (
        star[FACT]
        .filter(F.col("total_price").isNotNull())
        .groupBy("store_id")
        .agg(
            F.count("*").alias("sales"),
            F.percentile_approx("total_price", probabilities, QUANTILE_ACCURACY).alias(
                "checks"
            ),
        )
        .join(star[STORE].select("store_id"), "store_id")
    )
    percentile_columns = [
        F.col("checks")[i].alias(f"p{level}") for i, level in enumerate(PERCENTILES)
    ]
    return stores.select("store_id", "sales", *percentile_columns)


def approx_hot_keys(
    spark: SparkSession, source: Source, *, share: float = 0.01
) -> DataFrame:
    """Find foreign key values, including null, that each account for at least `share` of all sales.

    Counts are approximate, so the threshold is lowered to 75% of `share` to avoid false negatives.
    """
    foreign_keys = [table.key for table in FACT.parents]
    unpivoted = StoredStar(spark, source)[FACT].unpivot(
        [], foreign_keys, "column_name", "key_id"
    )
    sketch = F.call_function("approx_top_k_accumulate", "key_id", F.lit(TRACKED_KEYS))
    merged_sketch = F.call_function(
        "approx_top_k_combine", "sketch", F.lit(TRACKED_KEYS)
    )
    top_keys = F.call_function("approx_top_k_estimate", "sketch", F.lit(TRACKED_KEYS))
    return (
        unpivoted.withColumn("group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("column_name", "group")
        .agg(sketch.alias("sketch"), F.count("*").alias("sales"))
        .groupBy("column_name")
        .agg(merged_sketch.alias("sketch"), F.sum("sales").alias("sales"))
        .select("column_name", "sales", F.inline(top_keys))
        .filter(F.col("count") >= 0.75 * share * F.col("sales"))
        .select(
            "column_name",
            F.col("item").alias("key_id"),
            F.col("count").alias("approx_rows"),
        )
    )
