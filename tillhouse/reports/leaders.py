"""Rankings built from the marts. Null measures sort last and ties are broken by ascending id."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import coalesce_money, money_sum
from tillhouse.functions.text import coalesce_unknown
from tillhouse.operators.ordering import with_running_sum
from tillhouse.operators.picking import get_top_n, get_top_n_per_group
from tillhouse.operators.stacking import explode_records
from tillhouse.schema import FACT, PRODUCT, STORE, TOTAL_TYPE
from tillhouse.sources.tables import Source, StoredStar
from tillhouse.warehouse import marts

# A product qualifies for a class if the cumulative revenue share before it is below this threshold.
CLASS_A_SHARE = Decimal("0.80")
CLASS_B_SHARE = Decimal("0.95")


def top_products(spark: SparkSession, source: Source, *, count: int = 10) -> DataFrame:
    """Return the top products by units sold."""
    products = marts.product_mart(StoredStar(spark, source)).select(
        "product_id", "product_name", "pet_category", "total_sold", "total_revenue"
    )
    return get_top_n(products, [F.desc("total_sold"), "product_id"], count)


def top_customers(spark: SparkSession, source: Source, *, count: int = 10) -> DataFrame:
    """Return the top customers by total spend."""
    customers = marts.customer_mart(StoredStar(spark, source))
    return get_top_n(customers, [F.desc("total_spent"), "customer_id"], count)


def top_stores(spark: SparkSession, source: Source, *, count: int = 10) -> DataFrame:
    """Return the top stores by revenue."""
    stores = marts.store_mart(StoredStar(spark, source)).drop("total_items_sold")
    return get_top_n(stores, [F.desc("total_revenue"), "store_id"], count)


def top_suppliers(spark: SparkSession, source: Source, *, count: int = 10) -> DataFrame:
    """Return the top suppliers by revenue."""
    suppliers = marts.supplier_mart(StoredStar(spark, source)).drop("total_items_sold")
    return get_top_n(suppliers, [F.desc("total_revenue"), "supplier_id"], count)


def best_worst_rated(
    spark: SparkSession, source: Source, *, count: int = 10
) -> DataFrame:
    """Return three rankings of sold products: best rated, worst rated and most reviewed."""
    products = marts.compute_quality_mart(StoredStar(spark, source)).drop(
        "total_revenue"
    )
    metrics = {
        "best": F.col("product_rating"),
        "worst": -F.col("product_rating"),
        "most_reviewed": F.col("product_reviews"),
    }
    exploded_metrics = explode_records(
        {"list_name": name, "merit": metrics[name].cast("double")} for name in metrics
    )
    candidates = products.select("*", exploded_metrics).filter(
        F.col("merit").isNotNull()
    )
    ranked = get_top_n_per_group(
        candidates, ["list_name"], [F.desc("merit"), "product_id"], count
    )
    return ranked.select("list_name", "rank", *products.columns)


def top_products_per_store(
    spark: SparkSession, source: Source, *, count: int = 3
) -> DataFrame:
    """Return the top products by revenue for each store and year."""
    star = StoredStar(spark, source)
    product_sales = (
        star[FACT]
        .filter(F.col("sale_date").isNotNull())
        .groupBy("store_id", F.year("sale_date").alias("year"), "product_id")
        .agg(
            money_sum("total_price").alias("total_revenue"),
            F.sum("quantity").alias("total_sold"),
        )
        .join(
            star[PRODUCT].select("product_id", coalesce_unknown("product_name")),
            "product_id",
        )
    )
    order_by = [F.desc("total_revenue"), "product_id"]
    # Join stores after the top-N filter, when even the high-volume online store has few rows.
    ranked = get_top_n_per_group(product_sales, ["store_id", "year"], order_by, count)
    return ranked.join(star[STORE].select("store_id"), "store_id").select(
        "store_id",
        "year",
        "rank",
        "product_id",
        "product_name",
        "total_revenue",
        "total_sold",
    )


def product_revenue_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all sold products by revenue, with a running total and an ABC class."""
    products = marts.product_mart(StoredStar(spark, source)).select(
        "product_id", coalesce_money("total_revenue").alias("total_revenue")
    )
    order_by = [F.desc("total_revenue"), "product_id"]
    ranked, grand_total = with_running_sum(
        products, order_by, "total_revenue", "rank", "running"
    )
    preceding_revenue = F.col("running") - F.col("total_revenue")
    abc_class = (
        F.when(preceding_revenue < grand_total * CLASS_A_SHARE, "A")
        .when(preceding_revenue < grand_total * CLASS_B_SHARE, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "total_revenue",
        "rank",
        F.col("running").cast(TOTAL_TYPE).alias("running_revenue"),
        abc_class.alias("abc_class"),
    )
