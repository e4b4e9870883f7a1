"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize

BUCKET_WIDTH = 1000


def compute_exact_quantiles(
    df: DataFrame, group_col: str, value_col: str, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Return one row per group and one column per quantile q: the value at rank ceil(q * n).

    Values are integers or monetary amounts. Null values are ignored, and null keys form their own
    group. Counts per distinct value are summed into buckets of width `BUCKET_WIDTH`, and only the
    buckets that contain a target rank are sorted, so no window runs over a group's raw rows.
    """
    counts = (
        df.filter(F.col(value_col).isNotNull()).groupBy(group_col, value_col).count()
    )
    # Wrapping the group key in a struct makes the join null-safe.
    bucket = F.struct(
        F.col(group_col).alias("owner"),
        F.floor(F.col(value_col) / BUCKET_WIDTH).alias("number"),
    )
    counts = materialize(counts).withColumn("band", bucket)

    def reaches_quantile(rank: Column, q: Fraction) -> Column:
        return rank * q.denominator >= F.col("total") * q.numerator

    group_window = Window.partitionBy("band.owner")
    buckets = (
        counts.groupBy("band")
        .agg(F.sum("count").alias("size"))
        .select(
            "band",
            "size",
            (
                F.sum("size").over(group_window.orderBy("band.number")) - F.col("size")
            ).alias("before"),
            F.sum("size").over(group_window).alias("total"),
        )
    )
    has_quantile = F.lit(False)
    for q in quantiles.values():
        has_quantile |= reaches_quantile(
            F.col("before") + F.col("size"), q
        ) & ~reaches_quantile(F.col("before"), q)

    running_count = F.sum("count").over(Window.partitionBy("band").orderBy(value_col))
    ranked = counts.join(buckets.filter(has_quantile), "band").withColumn(
        "upto", F.col("before") + running_count
    )
    return ranked.groupBy(group_col).agg(
        *[
            F.min(F.when(reaches_quantile(F.col("upto"), q), F.col(value_col))).alias(
                name
            )
            for name, q in quantiles.items()
        ]
    )
