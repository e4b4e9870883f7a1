"""Customer segmentation using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import coalesce_money
from tillhouse.schema import FACT
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Source, StoredStar

NUM_INITIALISATIONS = 4
# Training stops only when no centroid moves further than this, in standard deviations.
CONVERGENCE_TOLERANCE = 1e-3
_UNLIMITED_ITERATIONS = 2**31 - 1


def segment_customers(
    spark: SparkSession, source: Source, *, segments: int = 5
) -> DataFrame:
    """Return each customer's recency, frequency and monetary (RFM) features and segment.

    K-means runs to convergence on the standardised features of all customers. The lowest-cost
    model from several initialisations is used.
    """
    customers = _build_rfm_features(StoredStar(spark, source)[FACT])
    scaled_features = _standardise_features(
        customers,
        F.col("recency_days"),
        F.log("purchases"),
        F.log1p(F.greatest("total_spent", F.lit(0))),
    )
    features_df = customers.withColumn(
        "features", array_to_vector(F.array(scaled_features))
    )
    if len(customers.select(scaled_features).distinct().take(2)) < 2:
        return customers.withColumn("segment", F.lit(0))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=segments,
            seed=seed,
            maxIter=_UNLIMITED_ITERATIONS,
            tol=CONVERGENCE_TOLERANCE,
        ).fit(features_df)

    models = run_concurrently(spark, fit_kmeans, range(NUM_INITIALISATIONS)).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return (
        best_model.transform(features_df)
        .drop("features")
        .withColumnRenamed("prediction", "segment")
    )


def _build_rfm_features(sales: DataFrame) -> DataFrame:
    customer_totals = materialize(
        sales.filter(F.col("sale_date").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("sale_date").alias("last_sale"),
            F.count("*").alias("purchases"),
            coalesce_money(F.sum("total_price")).alias("total_spent"),
        )
    )
    as_of_date = customer_totals.agg(F.max("last_sale")).scalar()
    recency = F.datediff(as_of_date, "last_sale").alias("recency_days")
    known_customers = customer_totals.filter(F.col("customer_id").isNotNull())
    return known_customers.select("customer_id", recency, "purchases", "total_spent")


def _standardise_features(df: DataFrame, *features: Column) -> list[Column]:
    """Scale each feature to mean 0 and variance 1 over `df`. Constant features become 0."""
    stats = df.agg(
        *[
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in features
        ]
    ).first()
    return [
        (feature - mean) / stddev if has_variance else F.lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(features, stats)
    ]
