"""Product recommendations based on the purchases of similar customers.

Customers are grouped into communities by what they buy and how often. Each customer is recommended
their community's most purchased items that they have not bought, followed by global bestsellers.
Each purchase is counted once, and no purchase pairs are generated. An item is identified by its
product name, regardless of size or colour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.communities import detect_communities
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordering import with_row_number
from tillhouse.operators.picking import get_top_n_per_group
from tillhouse.schema import FACT, PRODUCT
from tillhouse.session import get_shuffle_parallelism
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Source, StoredStar

# Chunk size for spreading long ranges of ranking positions across tasks. Does not affect results.
POSITIONS_PER_PART = 2000

_GLOBAL_COMMUNITY_ID = 2**63 - 1


def recommend_products(
    spark: SparkSession, source: Source, *, count: int = 10, held_out_days: int = 180
) -> DataFrame:
    """Recommend the items each customer is most likely to buy, excluding past purchases.

    The last `held_out_days` days are held out for evaluation; use 0 to train on all data.
    """
    star = StoredStar(spark, source)
    sales = star[FACT].select("customer_id", "product_id", "sale_date").dropna()
    product_names = star[PRODUCT].select("product_id", "product_name").dropna()
    last_sale_dates = sales.groupBy("product_id").agg(F.max("sale_date").alias("day"))
    cutoff = last_sale_dates.join(product_names, "product_id", "semi").agg(
        F.date_sub(F.max("day"), held_out_days)
    )
    train_sales = sales.filter(F.col("sale_date") <= cutoff.scalar())
    purchase_counts = train_sales.groupBy("customer_id", "product_id").count()
    purchases = (
        skew_join(purchase_counts, product_names, "product_id", "inner", census=sales)
        .groupBy("customer_id", "product_name")
        .agg(F.sum("count").alias("times"))
    )
    return recommend(materialize(purchases), count)


def recommend(purchases: DataFrame, count: int) -> DataFrame:
    """Rank items per customer, given one `(customer_id, product_name, times)` row per pair."""
    popularity = purchases.groupBy("product_name").agg(F.count("*").alias("buyers"))
    items = with_row_number(popularity, [F.desc("buyers"), "product_name"], "item")
    item_ids = items.select("product_name", "item")
    interactions = skew_join(
        purchases, item_ids, "product_name", "inner", census=items, weight="buyers"
    )
    interactions = materialize(interactions.drop("product_name"))

    item_counts = interactions.groupBy("customer_id").agg(F.count("*").alias("owns"))
    customers = detect_communities(interactions, "customer_id", "item", "times")
    customers = materialize(customers.join(item_counts, "customer_id"))
    rankings = _rank_items_by_community(interactions, customers, items)

    candidates = skew_join(
        _positions(customers, rankings, count), rankings, "position", "inner"
    )
    unpurchased = (
        candidates.groupBy("customer_id", "item")
        .agg(F.min("position").alias("position"))
        .join(interactions, ["customer_id", "item"], "anti")
    )
    recommendations = materialize(
        get_top_n_per_group(unpurchased, ["customer_id"], ["position"], count)
    )
    return skew_join(recommendations, item_ids, "item", "inner").select(
        "customer_id", "rank", "product_name"
    )


def _rank_items_by_community(
    interactions: DataFrame, customers: DataFrame, items: DataFrame
) -> DataFrame:
    """Assign global positions by community, then purchase count, with global bestsellers last."""
    purchase_counts = (
        skew_join(
            interactions, customers, "customer_id", census=customers, weight="owns"
        )
        .groupBy("community", "item")
        .agg(F.sum("times").alias("times"))
    )
    item_scores = purchase_counts.union(
        items.select(F.lit(_GLOBAL_COMMUNITY_ID), "item", "buyers")
    )
    return with_row_number(
        item_scores, ["community", F.desc("times"), "item"], "position"
    )


def _positions(customers: DataFrame, rankings: DataFrame, count: int) -> DataFrame:
    """Return each customer's candidate positions in their community and global rankings.

    Takes enough top positions to leave `count` items after past purchases are excluded.
    """
    bounds = rankings.groupBy("community").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    memberships = customers.withColumn(
        "community", F.explode(F.array("community", F.lit(_GLOBAL_COMMUNITY_ID)))
    )
    last_position = F.least("last", F.col("first") + F.col("owns") + count - 1)
    chunk_positions = F.sequence(
        "start", F.least(F.col("start") + POSITIONS_PER_PART - 1, last_position)
    )
    return (
        skew_join(memberships, bounds, "community", "inner")
        .withColumn(
            "start",
            F.explode(F.sequence("first", last_position, F.lit(POSITIONS_PER_PART))),
        )
        .repartition(
            get_shuffle_parallelism(rankings.sparkSession), "customer_id", "start"
        )
        .select("customer_id", F.explode(chunk_positions).alias("position"))
    )
