"""Least-squares regression of a product's units sold on its rating, reviews and price."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations_with_replacement

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import coalesce_unknown
from tillhouse.schema import FACT, PRODUCT
from tillhouse.sources.tables import Source, StoredStar

FACTORS = {
    "rating_effect": "product_rating",
    "reviews_effect": "product_reviews",
    "price_effect": "product_price",
}


def fit_sales_factors(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a linear regression of units sold on rating, reviews and price for each pet category.

    Spark computes the sufficient statistics (sums of pairwise products) as decimals. Each
    category's four normal equations are then solved in exact rational arithmetic, so the fit is
    null only when the solution is not unique, even for large or nearly collinear values.
    """
    star = StoredStar(spark, source)
    units = star[FACT].groupBy("product_id").agg(F.sum("quantity").alias("units"))
    products = star[PRODUCT].select(
        "product_id", coalesce_unknown("pet_category"), *FACTORS.values()
    )
    observations = products.join(units, "product_id").dropna()

    values = [F.lit(1), *map(F.col, FACTORS.values()), F.col("units")]
    decimal_values = [value.cast("decimal(18,2)") for value in values]
    sums = F.array(
        [F.sum(a * b) for a, b in combinations_with_replacement(decimal_values, 2)]
    )
    fits = (
        observations.groupBy("pet_category")
        .agg(F.count("*").alias("products"), sums.alias("sums"))
        .withColumn("fit", _solve_least_squares(F.col("sums"), len(values)))
    )
    output_cols = ["intercept", *FACTORS, "r_squared"]
    return fits.select(
        "pet_category",
        "products",
        *[F.col("fit")[i].alias(name) for i, name in enumerate(output_cols)],
    )


def _solve_least_squares(sums: Column, size: int) -> Column:
    """Solve the normal equations and return the coefficients and R squared.

    `sums` is the upper triangle of the moment matrix of (1, factors, target).
    """

    def solve(upper_triangle) -> list[float | None]:
        moments = [[Fraction(0)] * size for _ in range(size)]
        for (i, j), total in zip(
            combinations_with_replacement(range(size), 2), upper_triangle
        ):
            moments[i][j] = moments[j][i] = Fraction(total)
        ss_total = moments[-1][-1] - moments[0][-1] ** 2 / moments[0][0]
        for k in range(size - 1):
            if moments[k][k] == 0:
                return [None] * size
            pivot_row = [value / moments[k][k] for value in moments[k]]
            moments = [
                [a - row[k] * b for a, b in zip(row, pivot_row)] for row in moments
            ]
            moments[k] = pivot_row
        # After elimination, the last column holds the coefficients and the residual sum of squares.
        *coefficients, ss_residual = (row[-1] for row in moments)
        return [
            *map(float, coefficients),
            float(1 - ss_residual / ss_total) if ss_total else None,
        ]

    @F.pandas_udf("array<double>")
    def solve_udf(upper_triangles: pd.Series) -> pd.Series:
        return upper_triangles.map(solve)

    return solve_udf(sums)
