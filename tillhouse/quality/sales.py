"""Sales fact table checks: mart reconciliation, duplicates, shelf-life violations and outliers."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import coalesce_money, sum_counts
from tillhouse.operators.joins import skew_join
from tillhouse.operators.quantiles import compute_exact_quantiles
from tillhouse.operators.stacking import union_all, aggregate_to_rows
from tillhouse.schema import (
    CUSTOMER,
    DATE,
    FACT,
    PRODUCT,
    STORE,
    SUPPLIER,
    TOTAL_TYPE,
    Table,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Source, StoredStar

# Amounts more than this many interquartile ranges below Q1 or above Q3 are outliers.
IQR_MULTIPLIER = 3


def mart_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Report the sales and revenue each mart includes, and those dropped for a missing dimension row.

    This explains why mart totals differ from each other and from the fact table.
    """
    star = StoredStar(spark, source)
    sales = star[FACT].withColumns({"lines": F.lit(1), "date": F.col("sale_date")})

    def sum_and_flag(totals: DataFrame, table: Table, *extra_keys: str) -> DataFrame:
        """Sum by `table`'s key and add a flag, named after the table, for keys that exist in it."""
        aggregated = totals.groupBy(table.key, *extra_keys).agg(
            F.sum("lines").alias("lines"), F.sum("total_price").alias("total_price")
        )
        existing_keys = star[table].select(table.key, F.lit(True).alias(table.name))
        return aggregated.join(existing_keys, table.key, "left").fillna(
            False, table.name
        )

    supplier_totals = sum_and_flag(
        sum_and_flag(sales, PRODUCT, SUPPLIER.key), SUPPLIER, PRODUCT.name
    )
    return union_all(
        [
            _reconcile_totals(
                supplier_totals,
                mart_product=F.col(PRODUCT.name),
                mart_quality=F.col(PRODUCT.name),
                mart_supplier=F.col(PRODUCT.name) & F.col(SUPPLIER.name),
            ),
            _reconcile_totals(
                sum_and_flag(sales, CUSTOMER), mart_customer=F.col(CUSTOMER.name)
            ),
            _reconcile_totals(sum_and_flag(sales, DATE), mart_date=F.col(DATE.name)),
            _reconcile_totals(sum_and_flag(sales, STORE), mart_store=F.col(STORE.name)),
        ]
    )


def _reconcile_totals(totals: DataFrame, **mart_filters: Column) -> DataFrame:
    line_count = F.col("lines")
    revenue = F.col("total_price")
    return aggregate_to_rows(
        totals,
        (
            {
                "mart": mart,
                "counted_sales": sum_counts(F.when(is_included, line_count)),
                "dropped_sales": sum_counts(F.when(~is_included, line_count)),
                "counted_revenue": coalesce_money(F.sum(F.when(is_included, revenue))),
                "dropped_revenue": coalesce_money(F.sum(F.when(~is_included, revenue))),
            }
            for mart, is_included in mart_filters.items()
        ),
    )


def check_double_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate sales stored under different ids, and the extra revenue they add.

    The marts do not deduplicate these, since identical lines may be separate, valid sales.
    """
    sales = StoredStar(spark, source)[FACT]
    value_columns = sales.drop(FACT.key).columns
    surplus = (F.col("total_price") * (F.col("bookings") - 1)).cast(TOTAL_TYPE)
    return (
        sales.groupBy(value_columns)
        .agg(F.min(FACT.key).alias("first_sale_id"), F.count("*").alias("bookings"))
        .filter(F.col("bookings") > 1)
        .select(
            "first_sale_id",
            *value_columns,
            "bookings",
            surplus.alias("surplus_revenue"),
        )
    )


def sales_outside_shelf_life(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales dated before the product's release or after its expiry, with the gap in days."""
    star = StoredStar(spark, source)
    sales = star[FACT].select("sale_id", "product_id", "store_id", "sale_date")
    product_dates = star[PRODUCT].select(
        "product_id", "product_release_date", "product_expiry_date"
    )
    days_early = F.datediff("product_release_date", "sale_date")
    days_late = F.datediff("sale_date", "product_expiry_date")
    return (
        skew_join(
            sales.filter(F.col("sale_date").isNotNull()),
            product_dates,
            "product_id",
            "inner",
        )
        .filter((days_early > 0) | (days_late > 0))
        .select(
            *sales.columns,
            F.when(days_early > 0, "before_release")
            .otherwise("after_expiry")
            .alias("reason"),
            F.when(days_early > 0, days_early)
            .otherwise(days_late)
            .alias("days_outside"),
        )
    )


def unusual_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales whose amount is an IQR outlier, using exact quartiles per product category."""
    star = StoredStar(spark, source)
    priced_sales = star[FACT].select("sale_id", "product_id", "total_price").dropna()
    categories = star[PRODUCT].select("product_id", "category_id")
    sales = materialize(
        skew_join(priced_sales, categories, "product_id", "inner").drop("product_id")
    )

    probabilities = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    quartiles = materialize(
        compute_exact_quantiles(sales, "category_id", "total_price", probabilities)
    )
    margin = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    return (
        skew_join(sales, quartiles, "category_id", "inner", null_safe=True)
        .filter(
            ~F.col("total_price").between(F.col("q1") - margin, F.col("q3") + margin)
        )
        .select("sale_id", "category_id", "total_price", "q1", "q3")
    )
