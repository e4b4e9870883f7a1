"""Volume checks that flag missing, unusually small or unusually large nightly loads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Source, read_journal, read_landing


def check_load_volumes(
    spark: SparkSession,
    source: Source,
    *,
    weeks: int = 4,
    tolerance: float = 1.5,
    as_of: str | None = None,
) -> DataFrame:
    """Compare daily row counts with the median of the previous `weeks` loads on the same weekday.

    Dates with no rows are `missing` and excluded from the median. A date is `low` or `high` if it
    deviates by more than a factor of `tolerance`, e.g. when a POS terminal did not report or a file
    was loaded twice. Every date is listed, from the earliest in the load journal or landing table
    to `as_of`, an ISO date such as 2025-01-31. Pass today's date to check whether last night's load
    arrived; by default the report ends at the latest load.
    """
    timestamps = (
        read_landing(spark, source)
        .select("loaded_at")
        .union(read_journal(spark, source))
    )
    daily_counts = (
        timestamps.dropna()
        .groupBy(F.col("loaded_at").cast("date").alias("load_date"))
        .count()
    )
    daily_counts = materialize(daily_counts)
    start = F.min("load_date")
    end = F.lit(date.fromisoformat(as_of)) if as_of else F.max("load_date")
    date_range = daily_counts.agg(
        F.when(start <= end, F.sequence(start, end)).alias("nights")
    )
    date_spine = date_range.select(F.explode("nights").alias("load_date"))

    # There is one row per load date, so window size is bounded by the number of days.
    weekday_window = Window.partitionBy(F.dayofweek("load_date")).orderBy("load_date")
    recent_counts = F.sort_array(
        F.collect_list("count").over(weekday_window.rowsBetween(1 - weeks, 0))
    )
    median = F.expr(
        "(recent[(size(recent) - 1) DIV 2] + recent[size(recent) DIV 2]) / 2"
    )
    medians = daily_counts.withColumn("recent", recent_counts).withColumn(
        "median", median
    )
    preceding_window = weekday_window.rowsBetween(Window.unboundedPreceding, -1)
    compared = date_spine.join(medians, "load_date", "left").select(
        "load_date",
        F.coalesce("count", F.lit(0)).alias("row_count"),
        F.last("median", ignorenulls=True).over(preceding_window).alias("usual_rows"),
    )

    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    status = (
        F.when(row_count == 0, "missing")
        .when(row_count * tolerance < baseline, "low")
        .when(row_count > baseline * tolerance, "high")
        .otherwise("ok")
    )
    return compared.withColumn("status", status)
