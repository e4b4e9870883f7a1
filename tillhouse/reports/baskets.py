"""Market basket analysis. A basket is one customer's purchases at one store on one day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.stacking import union_all
from tillhouse.schema import FACT, VISIT_KEY
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Source, StoredStar
from tillhouse.warehouse.facts import join_dimensions


def basket_pairs(
    spark: SparkSession, source: Source, *, min_baskets: int = 3
) -> DataFrame:
    """Return frequent product pairs, with confidence and lift for the association rule A -> B."""
    basket_items = _load_basket_items(spark, source)
    itemsets = find_frequent_itemsets(basket_items, min_baskets, max_size=2)
    item_a = F.col("items")[0]
    item_b = F.col("items")[1]
    item_counts = itemsets[1].select(item_a, "baskets")
    pairs = itemsets[2].select(
        item_a.alias("product_a"), item_b.alias("product_b"), "baskets"
    )

    total_baskets = basket_items.agg(F.count_distinct(*VISIT_KEY)).scalar()
    confidence = F.col("baskets") / F.col("with_a")
    pairs_with_counts = join_dimensions(
        pairs,
        item_counts.toDF("product_a", "with_a"),
        item_counts.toDF("product_b", "with_b"),
    )
    return pairs_with_counts.select(
        *pairs.columns,
        confidence.alias("confidence"),
        (confidence / (F.col("with_b") / total_baskets)).alias("lift"),
    )


def frequent_product_sets(
    spark: SparkSession, source: Source, *, min_baskets: int = 3, max_size: int = 5
) -> DataFrame:
    """Return frequent itemsets of three or more products bought in the same basket."""
    itemsets = find_frequent_itemsets(
        _load_basket_items(spark, source), min_baskets, max_size
    )
    return union_all(itemsets[size] for size in range(3, max_size + 1)).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        "baskets",
    )


def _load_basket_items(spark: SparkSession, source: Source) -> DataFrame:
    basket_items = (
        StoredStar(spark, source)[FACT]
        .select(*VISIT_KEY, "product_id")
        .dropna()
        .distinct()
    )
    return materialize(basket_items.withColumnRenamed("product_id", "item"))
