"""Customer analytics: RFM scores, cohort retention and identity resolution."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import coalesce_money, money_sum, safe_divide
from tillhouse.functions.text import normalise_text
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.joins import skew_join
from tillhouse.operators.quantiles import compute_exact_quantiles
from tillhouse.operators.stacking import explode_records
from tillhouse.schema import CUSTOMER, FACT, TOTAL_TYPE
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Source, StoredStar

NUM_SCORE_BUCKETS = 5


def customer_rfm(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value, each scored from 1 to 5.

    A score is the value's quintile among all customers; ties get the same score. Scores are
    derived from four exact cut points per metric, which avoids a global sort of customers.
    """
    daily_spend = (
        StoredStar(spark, source)[FACT]
        .filter(F.col("sale_date").isNotNull())
        .groupBy("customer_id", "sale_date")
        .agg(F.sum("total_price").alias("spent"))
    )
    customer_totals = materialize(
        daily_spend.groupBy("customer_id").agg(
            F.max("sale_date").alias("last_sale"),
            F.count("*").alias("frequency"),
            coalesce_money(F.sum("spent")).alias("total_spent"),
        )
    )
    customers = customer_totals.filter(F.col("customer_id").isNotNull())
    metrics = {
        "r_score": F.unix_date("last_sale"),
        "f_score": F.col("frequency"),
        "m_score": F.col("total_spent"),
    }
    metric_values = customers.select(
        explode_records(
            {"score": name, "value": metric.cast(TOTAL_TYPE)}
            for name, metric in metrics.items()
        )
    )
    probabilities = {
        f"cut_{step}": Fraction(step, NUM_SCORE_BUCKETS)
        for step in range(1, NUM_SCORE_BUCKETS)
    }
    cut_points = compute_exact_quantiles(
        metric_values, "score", "value", probabilities
    ).take(len(metrics))

    def compute_score(name: str) -> Column:
        above_cut = [
            metrics[name] > row[cut]
            for row in cut_points
            if row.score == name
            for cut in probabilities
        ]
        return sum((flag.cast("int") for flag in above_cut), F.lit(1)).alias(name)

    latest_sale_date = customer_totals.agg(F.max("last_sale")).scalar()
    recency = F.datediff(latest_sale_date, "last_sale").alias("recency_days")
    return customers.select(
        "customer_id", recency, "frequency", "total_spent", *map(compute_score, metrics)
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    monthly_activity = (
        StoredStar(spark, source)[FACT]
        .filter(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
        .groupBy("customer_id", F.trunc("sale_date", "month").alias("month"))
        .agg(F.sum("total_price").alias("spent"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohorts = monthly_activity.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_customers"),
        money_sum("spent").alias("total_revenue"),
    )
    # Everyone in a cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        safe_divide(F.col("active_customers"), cohort_size).alias("retention"),
        "total_revenue",
    )


def resolve_customer_identities(spark: SparkSession, source: Source) -> DataFrame:
    """Map each customer row to a person, with that person's row count and total spend.

    Rows match on email, or on full name and postal code, ignoring case and leading or trailing
    spaces. Each connected component of matching rows is one person.
    """
    star = StoredStar(spark, source)
    components = find_connected_components(_build_identity_edges(star[CUSTOMER])).toDF(
        "customer_id", "label"
    )
    spending = (
        star[FACT].groupBy("customer_id").agg(F.sum("total_price").alias("spent"))
    )
    customers = materialize(
        star[CUSTOMER]
        .select("customer_id")
        .join(components, "customer_id", "left")
        .join(spending, "customer_id", "left")
        .withColumn("label", F.coalesce("label", "customer_id"))
    )
    persons = customers.groupBy("label").agg(
        F.min("customer_id").alias("person_id"),
        F.count("*").alias("person_rows"),
        coalesce_money(F.sum("spent")).alias("person_spent"),
    )
    return skew_join(customers.drop("spent"), persons, "label").drop("label")


def _build_identity_edges(customers: DataFrame) -> DataFrame:
    """Link each row to the lowest customer id per shared match key, avoiding all-pairs edges."""

    def build_match_key(*columns: str) -> Column:
        parts = F.array(
            [normalise_text(F.coalesce(name, F.lit(""))) for name in columns]
        )
        return F.when(~F.array_contains(parts, ""), parts)

    match_key = F.explode(
        F.array(
            build_match_key("email"),
            build_match_key("first_name", "last_name", "postal_code"),
        )
    )
    customer_keys = materialize(
        customers.select("customer_id", match_key).toDF("a", "mark").dropna()
    )
    shared_keys = (
        customer_keys.groupBy("mark")
        .agg(F.min("a").alias("b"), F.count("*").alias("rows"))
        .filter(F.col("rows") > 1)
    )
    return skew_join(customer_keys, shared_keys, "mark", "inner").select("a", "b")
