"""Predict product categories with naive Bayes on names, descriptions and price buckets."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.schema import CATEGORY, PRODUCT
from tillhouse.sources.tables import Source, StoredStar

# With feature hashing, the model size depends only on the number of categories.
NUM_HASH_FEATURES = 2**17
SMOOTHING = 0.2
# Hold out every fifth product id from training for evaluation.
HOLDOUT_MODULUS = 5


def predict_missing_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return every product with its known category, if any, and its predicted category."""
    star = StoredStar(spark, source)
    categories = star[CATEGORY].select(
        "category_id", F.col("category_id").alias("known_category_id")
    )
    products = skew_join(star[PRODUCT], categories, "category_id").select(
        "product_id",
        "known_category_id",
        (F.col("product_id") % HOLDOUT_MODULUS == 0).alias("held_out"),
        _feature_tokens().alias("clues"),
    )
    hasher = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    products = hasher.transform(products)
    train_df = products.filter(
        F.col("known_category_id").isNotNull() & ~F.col("held_out")
    )

    predicted = F.lit(None)
    if not train_df.isEmpty():
        indexer = StringIndexer(
            inputCol="known_category_id",
            outputCol="label",
            stringOrderType="alphabetAsc",
        ).fit(train_df)
        classifier = NaiveBayes(modelType="complement", smoothing=SMOOTHING)
        products = classifier.fit(indexer.transform(train_df)).transform(products)
        predicted = F.lit(list(indexer.labels))[F.col("prediction").cast("int")]
    return products.select(
        "product_id",
        "known_category_id",
        "held_out",
        predicted.cast("bigint").alias("predicted_category_id"),
    )


def _feature_tokens() -> Column:
    """Build feature tokens from the product name (double weight), description and price buckets."""

    def tokenize(column: str) -> Column:
        text = F.lower(F.coalesce(column, F.lit("")))
        tokens = F.array_distinct(
            F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)
        )
        return F.transform(tokens, lambda token: F.concat(F.lit(f"{column}:"), token))

    # Use two sets of buckets, offset by half a step, so similar prices across a boundary share a token.
    price_buckets = [
        F.concat(F.lit(f"price+{shift}:"), F.floor(F.log("product_price") + shift))
        for shift in (0, 0.5)
    ]
    name_tokens = tokenize("product_name")
    return F.concat(
        name_tokens,
        name_tokens,
        tokenize("product_description"),
        F.array_compact(F.array(price_buckets)),
    )
