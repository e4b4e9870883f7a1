"""Mart rollups by category and location. Missing string values are grouped as `Unknown`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import money_sum, safe_divide
from tillhouse.functions.text import UNKNOWN, coalesce_unknown
from tillhouse.operators.stacking import append_null_row
from tillhouse.schema import CUSTOMER, FACT, PRODUCT
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Source, StoredStar
from tillhouse.warehouse import marts
from tillhouse.warehouse.facts import get_stores_with_location


def revenue_by_pet_category(spark: SparkSession, source: Source) -> DataFrame:
    """Report products sold, revenue, units and share of total revenue per pet category."""
    categories = materialize(
        marts.product_mart(StoredStar(spark, source))
        .groupBy("pet_category")
        .agg(
            F.count("*").alias("products"),
            money_sum("total_revenue").alias("total_revenue"),
            F.sum("total_sold").alias("total_sold"),
        )
    )
    grand_total = categories.agg(F.sum("total_revenue")).scalar()
    return categories.withColumn(
        "revenue_share", safe_divide(F.col("total_revenue"), grand_total)
    )


def customers_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Report buyers, purchases, total spend and average sale line amount per country."""
    star = StoredStar(spark, source)
    countries = star[CUSTOMER].select("customer_id", coalesce_unknown("country"))
    return (
        marts.compute_additive_totals(star[FACT], "customer_id")
        .join(countries, "customer_id")
        .groupBy("country")
        .agg(
            F.count("*").alias("customers"),
            F.sum("lines").alias("purchases_count"),
            money_sum("revenue").alias("total_spent"),
            safe_divide(F.sum("revenue"), F.sum("priced_lines")).alias("avg_check"),
        )
    )


def sales_by_city_country(spark: SparkSession, source: Source) -> DataFrame:
    """Report stores, revenue and units per city, plus country subtotals with a null city."""
    grouping_sets = [["store_country", "store_city"], ["store_country"]]
    return (
        marts.store_mart(StoredStar(spark, source))
        .groupingSets(grouping_sets, "store_country", "store_city")
        .agg(
            F.count("*").alias("stores"),
            money_sum("total_revenue").alias("total_revenue"),
            F.sum("total_items_sold").alias("total_items_sold"),
        )
    )


def sales_by_supplier_country(spark: SparkSession, source: Source) -> DataFrame:
    """Report suppliers, revenue, units and average product price across sale lines, per country."""
    return (
        marts.compute_supplier_totals(StoredStar(spark, source))
        .groupBy("country")
        .agg(
            F.count("*").alias("suppliers"),
            money_sum("total_revenue").alias("total_revenue"),
            F.sum("total_items_sold").alias("total_items_sold"),
            safe_divide(F.sum("list_prices"), F.sum("listed_lines")).alias(
                "avg_product_price"
            ),
        )
    )


def sales_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate all sales by year, store country and pet category, with subtotals and a grand total.

    The `by_` columns flag which dimensions a row is grouped by, distinguishing undated sales from
    the all-years total. Sales are pre-aggregated before each join and before the cube expands rows.
    """
    star = StoredStar(spark, source)

    def sum_measures(grouped: GroupedData, *flags: Column) -> DataFrame:
        return grouped.agg(
            *flags,
            F.sum("sales").alias("sales"),
            money_sum("total_revenue").alias("total_revenue"),
            F.sum("total_items_sold").alias("total_items_sold"),
        )

    sales = star[FACT].select(
        F.year("sale_date").alias("year"),
        "store_id",
        "product_id",
        F.lit(1).alias("sales"),
        F.col("total_price").alias("total_revenue"),
        F.col("quantity").alias("total_items_sold"),
    )
    pet_categories = star[PRODUCT].select("product_id", "pet_category")
    countries = get_stores_with_location(star).select("store_id", "store_country")
    by_product = sum_measures(sales.groupBy("year", "store_id", "product_id"))
    with_category = by_product.join(pet_categories, "product_id", "left")
    by_store = sum_measures(with_category.groupBy("year", "store_id", "pet_category"))
    cube_input = by_store.join(countries, "store_id", "left").fillna(UNKNOWN)

    dimensions = {
        "by_year": "year",
        "by_country": "store_country",
        "by_pet": "pet_category",
    }
    flags = [
        (F.grouping(column) == 0).alias(flag) for flag, column in dimensions.items()
    ]
    cube = sum_measures(cube_input.cube(*dimensions.values()), *flags)
    return cube.select(
        *dimensions, *dimensions.values(), "sales", "total_revenue", "total_items_sold"
    )


def rating_sales_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate ratings and review counts with units sold, per pet category and overall."""
    units = F.col("total_sold")

    def pearson_corr(name: str) -> Column:
        """Return the correlation with units sold, or null unless both vary across non-null pairs."""
        x = F.when(units.isNotNull(), F.col(name))
        y = F.when(F.col(name).isNotNull(), units)
        stddev_product = F.sqrt(F.var_pop(x) * F.var_pop(y))
        has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        return F.when(has_variance, F.try_divide(F.covar_pop(x, y), stddev_product))

    return (
        append_null_row(marts.product_mart(StoredStar(spark, source)))
        .rollup("pet_category")
        .agg(
            F.count("product_id").alias("products"),
            pearson_corr("product_rating").alias("rating_corr"),
            pearson_corr("product_reviews").alias("reviews_corr"),
            (F.grouping("pet_category") == 1).alias("overall"),
        )
        .filter(F.col("overall") | (F.col("products") > 0))
        .drop("overall")
    )
