"""Sales marts aggregated by product, customer, month, store, supplier, seller and brand.

Each mart aggregates the fact table by foreign key before joining, so a skewed key (a bestseller or
the online store) is a single row before the join shuffle. Sales with no matching dimension row are
excluded. Averages are per sale line, and null strings are filled with `Unknown`.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import (
    exact_mean,
    coalesce_money,
    money_sum,
    safe_divide,
    sum_counts,
)
from tillhouse.functions.text import UNKNOWN, coalesce_unknown
from tillhouse.schema import CUSTOMER, FACT, PRODUCT, SELLER, STORE, SUPPLIER, VISIT_KEY
from tillhouse.sources.tables import Star
from tillhouse.warehouse.facts import (
    get_date_dimension,
    get_products_with_brand_and_category,
    get_stores_with_location,
)


def _aggregate_by_member(
    sales: DataFrame, dimension: DataFrame, **measures: Column
) -> DataFrame:
    join_key = dimension.columns[0]
    totals = sales.groupBy(join_key).agg(
        *[expr.alias(name) for name, expr in measures.items()]
    )
    return dimension.join(totals, join_key).fillna(UNKNOWN)


def aggregate_supplier_product_sales(star: Star) -> DataFrame:
    """Aggregate sales by supplier and product as shared input for the supplier and product marts."""
    return (
        star[FACT]
        .groupBy("supplier_id", "product_id")
        .agg(
            money_sum("total_price").alias("total_price"),
            F.sum("quantity").alias("quantity"),
            F.count("*").alias("lines"),
        )
    )


def product_mart(star: Star, supplied: DataFrame | None = None) -> DataFrame:
    """Compute revenue and units sold per product.

    If given, `supplied` (the output of `aggregate_supplier_product_sales`) replaces the fact table.
    """
    sales = star[FACT] if supplied is None else supplied
    products = star[PRODUCT].select(
        "product_id",
        "product_name",
        "pet_category",
        "product_rating",
        "product_reviews",
    )
    return _aggregate_by_member(
        sales,
        products,
        total_revenue=money_sum("total_price"),
        total_sold=F.sum("quantity"),
    )


def derive_quality_mart(product_mart_df: DataFrame) -> DataFrame:
    """Derive the quality mart from the product mart so that the two stay consistent."""
    review_cols = ["product_rating", "product_reviews"]
    return product_mart_df.select(
        "product_id", "product_name", *review_cols, "total_sold", "total_revenue"
    )


def compute_quality_mart(star: Star) -> DataFrame:
    """Return the rating, review count and sales totals for each product."""
    return derive_quality_mart(product_mart(star))


def aggregate_customer_spending(sales: DataFrame) -> DataFrame:
    """Aggregate batch or streaming sales into the customer mart's measures by customer ID."""
    return sales.groupBy("customer_id").agg(
        money_sum("total_price").alias("total_spent"),
        exact_mean("total_price").alias("avg_check"),
        F.count("*").alias("purchases_count"),
    )


def with_customer_details(spending: DataFrame, customers: DataFrame) -> DataFrame:
    """Join customer details to `aggregate_customer_spending` output, dropping unmatched IDs."""
    details = customers.select("customer_id", "first_name", "last_name", "country")
    return details.join(spending, "customer_id").fillna(UNKNOWN)


def customer_mart(star: Star) -> DataFrame:
    """Compute total spend, average check and purchase count per customer."""
    return with_customer_details(
        aggregate_customer_spending(star[FACT]), star[CUSTOMER]
    )


def compute_additive_totals(sales: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute sums and counts per group that `compute_monthly_measures` can roll up later."""
    return sales.groupBy(*group_cols).agg(
        money_sum("total_price").alias("revenue"),
        F.count("*").alias("lines"),
        F.count("total_price").alias("priced_lines"),
        F.sum("quantity").alias("items"),
    )


def compute_monthly_measures(totals: DataFrame) -> DataFrame:
    """Roll up `compute_additive_totals` output with year and month columns into date mart rows."""
    return totals.groupBy("year", "month").agg(
        money_sum("revenue").alias("total_revenue"),
        safe_divide(F.sum("revenue"), F.sum("priced_lines")).alias("avg_order_size"),
        F.sum("items").alias("total_items_sold"),
    )


def compute_daily_totals(star: Star) -> DataFrame:
    """Compute additive totals for each day in the date dimension that has sales."""
    return compute_additive_totals(star[FACT], "sale_date").join(
        get_date_dimension(star), "sale_date"
    )


def date_mart(star: Star) -> DataFrame:
    """Compute revenue, average order size and units sold per month."""
    return compute_monthly_measures(compute_daily_totals(star))


def store_mart(star: Star) -> DataFrame:
    """Compute revenue, average check and units sold per store, with its city and country."""
    return _aggregate_by_member(
        star[FACT],
        get_stores_with_location(star).select(
            "store_id", "store_name", "store_city", "store_country"
        ),
        total_revenue=money_sum("total_price"),
        avg_check=exact_mean("total_price"),
        total_items_sold=F.sum("quantity"),
    )


def compute_supplier_totals(star: Star, supplied: DataFrame | None = None) -> DataFrame:
    """Sum revenue, units and each sale line's list price per supplier, excluding unmatched products.

    Each list price is weighted by its line count to avoid joining individual sales to products.
    """
    supplied = aggregate_supplier_product_sales(star) if supplied is None else supplied
    price = F.col("product_price")
    line_count = F.col("lines")
    return _aggregate_by_member(
        supplied.join(
            star[PRODUCT].select("product_id", "product_price"), "product_id"
        ),
        star[SUPPLIER].select("supplier_id", "name", "country"),
        total_revenue=money_sum("total_price"),
        total_items_sold=F.sum("quantity"),
        list_prices=F.sum(price * line_count),
        listed_lines=F.sum(F.when(price.isNotNull(), line_count)),
    )


def supplier_mart(star: Star, supplied: DataFrame | None = None) -> DataFrame:
    """Compute revenue, average product price and units sold per supplier."""
    avg_price = safe_divide(F.col("list_prices"), F.col("listed_lines")).alias(
        "avg_product_price"
    )
    return compute_supplier_totals(star, supplied).select(
        "supplier_id", "name", "country", "total_revenue", avg_price, "total_items_sold"
    )


def seller_mart(star: Star) -> DataFrame:
    """Compute revenue, average check, units sold and exact distinct customer count per seller."""
    return _aggregate_by_member(
        star[FACT],
        star[SELLER].select("seller_id", "first_name", "last_name", "country"),
        total_revenue=money_sum("total_price"),
        avg_check=exact_mean("total_price"),
        total_items_sold=F.sum("quantity"),
        customers=F.count_distinct("customer_id"),
    )


def compute_brand_category_mart(star: Star) -> DataFrame:
    """Compute distinct products sold, revenue and units per brand name and category name."""
    product_lookup = get_products_with_brand_and_category(star).select(
        "product_id", "brand_name", "category_name"
    )
    product_totals = compute_additive_totals(star[FACT], "product_id").join(
        product_lookup, "product_id"
    )
    return product_totals.groupBy(
        coalesce_unknown("brand_name"), coalesce_unknown("category_name")
    ).agg(
        F.count("*").alias("products"),
        money_sum("revenue").alias("total_revenue"),
        F.sum("items").alias("total_sold"),
    )


def compute_visit_mart(star: Star) -> DataFrame:
    """Compute visit-level metrics per store, unlike the store mart's per-line average check.

    A visit is all sale lines with the same customer, store and date. Lines with a null in any of
    these keys are excluded.
    """
    return _aggregate_by_member(
        compute_additive_totals(star[FACT].dropna(subset=VISIT_KEY), *VISIT_KEY),
        star[STORE].select("store_id", "store_name"),
        visits=F.count("*"),
        total_revenue=money_sum("revenue"),
        avg_visit_total=exact_mean("revenue"),
        avg_visit_lines=exact_mean("lines"),
    )


def compute_returns_mart(star: Star) -> DataFrame:
    """Compute units sold and returned separately per product; the other marts report net units."""
    quantity = F.col("quantity")
    product_totals = _aggregate_by_member(
        star[FACT],
        star[PRODUCT].select("product_id", "product_name", "product_rating"),
        units_sold=sum_counts(F.when(quantity > 0, quantity)),
        units_returned=-sum_counts(F.when(quantity < 0, quantity)),
        refunded=coalesce_money(-F.sum(F.when(quantity < 0, F.col("total_price")))),
    )
    return product_totals.withColumn(
        "return_rate", safe_divide(F.col("units_returned"), F.col("units_sold"))
    )


class Mart(NamedTuple):
    """A published mart's name and its key, revenue, amount and average columns."""

    name: str
    entity: str
    revenue: str
    amount: str
    average: str | None = None


PRODUCT_MART = Mart("mart_product", "product_id", "total_revenue", "total_sold")
QUALITY_MART = Mart("mart_quality", "product_id", "total_revenue", "total_sold")
CUSTOMER_MART = Mart(
    "mart_customer", "customer_id", "total_spent", "purchases_count", "avg_check"
)
STORE_MART = Mart(
    "mart_store", "store_id", "total_revenue", "total_items_sold", "avg_check"
)
DATE_MART = Mart(
    "mart_date",
    "year * 100L + month",
    "total_revenue",
    "total_items_sold",
    "avg_order_size",
)
SUPPLIER_MART = Mart(
    "mart_supplier",
    "supplier_id",
    "total_revenue",
    "total_items_sold",
    "avg_product_price",
)

SALES_MARTS = (
    PRODUCT_MART,
    CUSTOMER_MART,
    DATE_MART,
    STORE_MART,
    SUPPLIER_MART,
    QUALITY_MART,
)
