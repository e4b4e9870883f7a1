"""Broadcast and repartition decisions based on Spark's size estimates. None triggers a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.session import get_shuffle_parallelism

_SPLIT_BYTES = 128 * 2**20


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(df) <= max(threshold, 0)


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition by a unique key if the input has too few splits for full parallelism."""
    num_partitions = get_shuffle_parallelism(df.sparkSession)
    is_small = _estimate_size_bytes(df) < num_partitions * _SPLIT_BYTES
    return df.repartition(num_partitions, key) if is_small else df


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
