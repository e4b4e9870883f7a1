"""Detect the loads that a job has not processed yet."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import IntegrityError
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize

LOADS_SCHEMA = "load_id bigint, row_count bigint"


class NewLoads(NamedTuple):
    """Unprocessed loads with their row counts, in `LOADS_SCHEMA`, and their landing rows."""

    loads: DataFrame
    rows: DataFrame


def find_new_loads(
    landing_df: DataFrame, processed_loads: DataFrame
) -> NewLoads | None:
    """Return the landing table's loads that are not in `processed_loads`, or None if none are new.

    Rows are filtered by a load id range, so a nightly run skips the files of earlier loads. A join
    is added only if an already processed load falls within that range.

    Raises `IntegrityError` if a load has grown since it was processed, because its new rows cannot
    be distinguished from the processed ones.
    """
    load_counts = landing_df.groupBy("load_id").agg(F.count("*").alias("row_count"))
    joined_counts = load_counts.join(
        processed_loads.withColumnRenamed("row_count", "taken"), "load_id", "left"
    )
    pending = materialize(
        joined_counts.filter(F.col("row_count") > F.coalesce("taken", F.lit(0)))
    )
    min_load_id, max_load_id, null_id_count, changed_load = pending.agg(
        F.min("load_id"),
        F.max("load_id"),
        F.count_if(F.isnull("load_id")),
        F.min(F.when(F.isnotnull("taken"), F.struct("load_id", "taken", "row_count"))),
    ).first()
    if changed_load:
        raise IntegrityError(
            f"Load {changed_load.load_id} has grown from {changed_load.taken} to {changed_load.row_count} rows since it"
            " was taken in. Give the added rows a load_id of their own."
        )
    if null_id_count:
        raise ValueError(
            "Landed rows need a load_id, so that no load is taken in twice."
        )
    if min_load_id is None:
        return None

    loads = pending.drop("taken")
    in_range = F.col("load_id").between(min_load_id, max_load_id)
    rows = landing_df.filter(in_range)
    if not processed_loads.filter(in_range).isEmpty():
        rows = skew_join(
            rows, loads, "load_id", "semi", census=loads, weight="row_count"
        )
    return NewLoads(loads, rows)
