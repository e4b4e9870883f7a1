"""Matching of product returns to their original purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.schema import FACT
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Source, StoredStar

_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]
_CUSTOMER_PRODUCT_DATE_KEY = [*_CUSTOMER_PRODUCT_KEY, "sale_date"]


def match_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Match each return to the customer's latest purchase of that product as of the return date.

    `status` is `matched`; `exceeds_purchases` if by the end of the return date the customer has
    returned more units than they bought; `no_purchase`; or `untraceable` if the return's customer,
    product or date is null.
    """
    sales = StoredStar(spark, source)[FACT].select(
        "sale_id", *_CUSTOMER_PRODUCT_DATE_KEY, "quantity"
    )
    returns = materialize(sales.filter(F.col("quantity") < 0))
    status = (
        F.when(F.greatest(*map(F.isnull, _CUSTOMER_PRODUCT_DATE_KEY)), "untraceable")
        .when(F.isnull("bought_on"), "no_purchase")
        .when(F.col("units_held") < 0, "exceeds_purchases")
        .otherwise("matched")
    )
    return skew_join(
        returns,
        _compute_daily_unit_balances(sales, returns),
        _CUSTOMER_PRODUCT_DATE_KEY,
    ).select(
        *returns.columns,
        "bought_on",
        F.datediff("sale_date", "bought_on").alias("days_kept"),
        status.alias("status"),
    )


def _compute_daily_unit_balances(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute daily unit balances and last purchase dates for customer-product pairs with returns.

    Sales are first aggregated per day, so window size is bounded by the number of days.
    """
    daily_units = (
        sales.dropna()
        .groupBy(_CUSTOMER_PRODUCT_DATE_KEY)
        .agg(
            F.sum("quantity").alias("units"),
            F.bool_or(F.col("quantity") > 0).alias("bought"),
        )
    )
    running_window = Window.partitionBy(_CUSTOMER_PRODUCT_KEY).orderBy("sale_date")
    return daily_units.join(
        returns.select(_CUSTOMER_PRODUCT_KEY).distinct(), _CUSTOMER_PRODUCT_KEY, "semi"
    ).select(
        *_CUSTOMER_PRODUCT_DATE_KEY,
        F.sum("units").over(running_window).alias("units_held"),
        F.max(F.when(F.col("bought"), F.col("sale_date")))
        .over(running_window)
        .alias("bought_on"),
    )
