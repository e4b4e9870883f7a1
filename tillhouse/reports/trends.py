"""Revenue trend reports. Sales are pre-aggregated by day or month to bound window partition sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import coalesce_money, safe_divide
from tillhouse.schema import FACT, STORE, TOTAL_TYPE
from tillhouse.sources.tables import Source, StoredStar
from tillhouse.warehouse import marts


def sales_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly revenue with prior-month, year-over-year, year-to-date and annual measures."""
    monthly_df = marts.date_mart(StoredStar(spark, source)).select(
        "year", "month", "total_revenue"
    )
    # Duplicate each month into the next year's window partition for the year-over-year comparison.
    year = F.col("year").cast("bigint")
    exploded_df = monthly_df.withColumn(
        "report_year", F.explode(F.array(year, year + 1))
    )
    two_year_window = Window.partitionBy("report_year").orderBy(
        year * 12 + F.col("month")
    )
    year_window = Window.partitionBy("report_year", "year")

    def lag_revenue(months_back: int) -> Column:
        return F.max("total_revenue").over(
            two_year_window.rangeBetween(-months_back, -months_back)
        )

    measures = {
        "previous_month_revenue": lag_revenue(1),
        "previous_year_revenue": lag_revenue(12),
        "year_ratio": safe_divide(F.col("total_revenue"), lag_revenue(12)),
        "year_to_date": F.sum("total_revenue")
        .over(year_window.orderBy("month"))
        .cast(TOTAL_TYPE),
        "year_revenue": F.sum("total_revenue").over(year_window).cast(TOTAL_TYPE),
    }
    return (
        exploded_df.withColumns(measures)
        .filter(year == F.col("report_year"))
        .drop("report_year")
    )


def store_moving_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue per store and trading day, with rolling totals over 7 and 28 calendar days."""
    star = StoredStar(spark, source)
    daily_df = (
        star[FACT]
        .filter(F.col("sale_date").isNotNull())
        .groupBy("store_id", "sale_date")
        .agg(coalesce_money(F.sum("total_price")).alias("revenue"))
        .join(star[STORE].select("store_id"), "store_id")
    )
    store_window = Window.partitionBy("store_id").orderBy(F.unix_date("sale_date"))
    return daily_df.withColumns(
        {
            f"revenue_{days}d": F.sum("revenue")
            .over(store_window.rangeBetween(1 - days, 0))
            .cast(TOTAL_TYPE)
            for days in (7, 28)
        }
    )
