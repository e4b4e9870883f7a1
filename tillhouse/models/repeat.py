"""Repeat purchase prediction using logistic regression on each customer's purchase dates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.schema import FACT
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Source, StoredStar

# Ridge penalty, in units of training examples: it stabilises small datasets and fades on large ones.
L2_PENALTY = 2.0
# The penalised loss is strictly convex. Stop when a step's improvement per example is below this.
_CONVERGENCE_TOLERANCE = 1e-14
# A feature with a smaller standard deviation is constant up to rounding error.
_MIN_STDDEV = 1e-9
_NUM_FEATURES = 7


def predict_repeat_purchase(
    spark: SparkSession, source: Source, *, days: int = 90
) -> DataFrame:
    """Return each customer's purchase probability and actual outcome for the last `days` days.

    The model is trained on outcomes from the preceding period of `days` days, then applied to
    features as of the start of the last period.
    """
    purchase_days = (
        StoredStar(spark, source)[FACT].select("customer_id", "sale_date").dropna()
    )
    purchase_days = purchase_days.select(
        "customer_id", F.unix_date("sale_date").alias("day")
    )
    cutoff = (purchase_days.agg(F.max("day")).first()[0] or 0) - days
    customers = materialize(
        purchase_days.distinct()
        .groupBy("customer_id")
        .agg(
            _features_and_label_as_of(cutoff - days, days).alias("lesson"),
            _features_and_label_as_of(cutoff, days).alias("question"),
        )
    )

    def select_examples(split_col: str) -> DataFrame:
        return customers.filter(F.col(split_col).isNotNull()).select(
            "customer_id", f"{split_col}.*"
        )

    predictions = _fit_and_predict(
        select_examples("lesson"), select_examples("question")
    )
    return predictions.select("customer_id", "bought_again", "probability")


def _features_and_label_as_of(cutoff: int, days: int) -> Column:
    """Build a customer's features as of `cutoff`, labelled by any purchase in the next `days` days."""
    days_ago = F.when(F.col("day") <= cutoff, cutoff - F.col("day"))
    features = F.array(
        F.log1p(F.min(days_ago)),
        F.sqrt(F.min(days_ago)),
        F.log1p(F.max(days_ago)),
        F.log1p(F.count(days_ago)),
        *[F.log1p(F.count_if(days_ago < periods * days)) for periods in (1, 2, 4)],
    )
    label = F.bool_or(F.col("day").between(cutoff + 1, cutoff + days))
    example = F.struct(features.alias("features"), label.alias("bought_again"))
    return F.when(F.count(days_ago) > 0, example)


def _fit_and_predict(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    num_examples, num_positives = train_df.agg(
        F.count("*"), F.count_if("bought_again")
    ).first()
    if num_positives in (0, num_examples):
        return test_df.withColumn(
            "probability", F.lit((num_positives + 1) / (num_examples + 2))
        )
    scaled_features = _standardise_features(train_df)
    weights = _fit_logistic_regression(
        train_df.select(scaled_features, "bought_again"), num_examples
    )
    return test_df.select("*", scaled_features).withColumn(
        "probability", _sigmoid(_log_odds(weights))
    )


def _standardise_features(train_df: DataFrame) -> Column:
    """Build the array `x`: a 1 for the intercept, followed by the standardised features."""
    features = [F.col("features")[i] for i in range(_NUM_FEATURES)]
    stats = train_df.agg(
        *[F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features]
    ).first()
    scaled = [
        (feature - mean) / (stddev if stddev > _MIN_STDDEV else 1.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]
    return F.array(F.lit(1.0), *scaled).alias("x")


def _log_odds(weights: np.ndarray) -> Column:
    return sum(F.col("x")[i] * weight for i, weight in enumerate(weights.tolist()))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _fit_logistic_regression(train_df: DataFrame, num_examples: int) -> np.ndarray:
    """Fit the weights with Newton's method, running one aggregation per iteration.

    Converges to the optimum regardless of row order.
    """
    indices = range(_NUM_FEATURES + 1)
    gradient_sql = ", ".join(f"sum((p - y) * x[{i}])" for i in indices)
    hessian_sql = ", ".join(
        f"sum(p * (1 - p) * x[{i}] * x[{j}])" for i in indices for j in indices
    )
    loss_sql = "sum(greatest(z, 0) + log1p(exp(-abs(z))) - y * z)"
    penalty = np.diag([0.0] + [L2_PENALTY] * _NUM_FEATURES)
    weights = np.zeros(len(indices))
    step = np.zeros(len(indices))
    best_loss = np.inf
    while True:
        loss, gradient, hessian = (
            train_df.withColumns(
                {"z": _log_odds(weights), "y": F.expr("double(bought_again)")}
            )
            .withColumn("p", _sigmoid(F.col("z")))
            .selectExpr(loss_sql, f"array({gradient_sql})", f"array({hessian_sql})")
            .first()
        )
        loss += weights @ penalty @ weights / 2
        if loss > best_loss and not np.isclose(loss, best_loss):
            # The last step overshot, so backtrack by half.
            step /= 2
            weights += step
            continue
        gradient = penalty @ weights + gradient
        step = np.linalg.solve(np.reshape(hessian, penalty.shape) + penalty, gradient)
        weights, best_loss = weights - step, loss
        if gradient @ step < _CONVERGENCE_TOLERANCE * num_examples:
            return weights
