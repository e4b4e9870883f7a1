"""Daily demand forecast per product category: recent level x weekday factor x seasonal factor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_counts
from tillhouse.schema import FACT, PRODUCT
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Source, StoredStar

HORIZON_DAYS = 28
# 52 weeks, so that a day is compared with the same weekday of an earlier year.
SEASONAL_LAG_DAYS = 364


def forecast_category_demand(
    spark: SparkSession, source: Source, *, level_days: int = 56
) -> DataFrame:
    """Return actual and forecast daily units per category, holding out the last four weeks.

    A category's level is its mean over the last `level_days` training days. A shorter window reacts
    faster to change; a longer one is more stable. All units are counted, including bulk orders.
    """
    star = StoredStar(spark, source)
    daily_units = materialize(
        star[FACT]
        .filter((F.col("quantity") > 0) & F.col("sale_date").isNotNull())
        .groupBy("product_id", "sale_date")
        .agg(F.sum("quantity").alias("units"))
        .join(star[PRODUCT].select("product_id", "category_id").dropna(), "product_id")
        .groupBy("category_id", F.unix_date("sale_date").alias("day"))
        .agg(F.sum("units").alias("units"))
    )
    last_day = daily_units.agg(F.max("day")).first()[0] or 0
    forecast = forecast_units(daily_units, last_day - HORIZON_DAYS + 1, level_days)
    return forecast.join(daily_units, ["category_id", "day"], "left").select(
        "category_id",
        F.date_from_unix_date("day").alias("sale_date"),
        F.coalesce("units", F.lit(0)).alias("actual_units"),
        "forecast_units",
    )


def forecast_units(
    daily_units: DataFrame, first_day: int, level_days: int
) -> DataFrame:
    """Forecast `HORIZON_DAYS` days from `first_day`, using earlier `(category_id, day, units)` rows.

    The level is each category's mean over the last `level_days` days. Weekday and seasonal factors
    are too noisy per category, so they are pooled across categories. The seasonal factor compares
    the same four weeks of prior years with the `level_days` days before them.
    """
    history = daily_units.filter(F.col("day") < first_day).select(
        "category_id", (first_day - F.col("day")).alias("age"), "units"
    )
    age = F.col("age")
    level = _sum_units_where(age <= level_days) / F.least(F.max(age), F.lit(level_days))
    levels = history.groupBy("category_id").agg(level.alias("level"))
    factors = F.posexplode(F.lit(_compute_seasonal_factors(history, level_days))).alias(
        "offset", "factor"
    )
    return levels.select("*", factors).select(
        "category_id",
        (F.col("offset") + first_day).alias("day"),
        (F.col("level") * F.col("factor")).alias("forecast_units"),
    )


def _compute_seasonal_factors(history: DataFrame, level_days: int) -> list[float]:
    """Return each forecast day's expected demand as a multiple of the recent daily mean."""
    age = F.col("age")
    history_days = history.agg(F.max(age)).first()[0] or 0
    in_full_weeks = age <= min(history_days // 7 * 7, SEASONAL_LAG_DAYS)
    prior_years = max(history_days - level_days, 0) // SEASONAL_LAG_DAYS
    in_prior_years = age.between(
        SEASONAL_LAG_DAYS - HORIZON_DAYS + 1,
        prior_years * SEASONAL_LAG_DAYS + level_days,
    )
    horizon_units, baseline_units, *weekday_units = history.agg(
        _sum_units_where(
            in_prior_years & (F.pmod(-age, F.lit(SEASONAL_LAG_DAYS)) < HORIZON_DAYS)
        ),
        _sum_units_where(
            in_prior_years & (age % SEASONAL_LAG_DAYS).between(1, level_days)
        ),
        *[
            _sum_units_where(in_full_weeks & (F.pmod(-age, F.lit(7)) == offset))
            for offset in range(7)
        ],
    ).first()
    seasonal_factor = (
        (horizon_units / HORIZON_DAYS) / (baseline_units / level_days)
        if horizon_units and baseline_units
        else 1.0
    )
    total_units = sum(weekday_units)
    weekday_factors = [
        7 * units / total_units if total_units else 1.0 for units in weekday_units
    ]
    return [
        seasonal_factor * weekday_factors[offset % 7] for offset in range(HORIZON_DAYS)
    ]


def _sum_units_where(condition: Column) -> Column:
    return sum_counts(F.when(condition, F.col("units")))
