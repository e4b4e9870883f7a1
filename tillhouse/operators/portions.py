"""Partition sizing for memory-intensive stages, such as grouping by all columns."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.hashing import key_hash
from tillhouse.session import SHUFFLE_PARTITIONS, overriding, get_shuffle_parallelism

ROWS_PER_TASK = 200_000
# Wide text rows take over ten times as much space in memory as in Parquet.
_SPLIT_BYTES = 16 * 2**20


@contextmanager
def in_portions(
    rows: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> Iterator[DataFrame]:
    """Yield `rows` with read and shuffle parallelism scaled to its size within the context.

    The input is repartitioned first if an unsplittable partition, such as a large row group or a
    JDBC partition, has more than twice `rows_per_task` rows.
    """
    spark = rows.sparkSession
    split_bytes = min(
        _SPLIT_BYTES,
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
    )
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        partition_counts = rows.groupBy(F.spark_partition_id()).count()
        total_rows, max_partition_rows = (
            partition_counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
        )
        num_partitions = max(
            get_shuffle_parallelism(spark), ceil(total_rows / rows_per_task)
        )
        if max_partition_rows > 2 * rows_per_task:
            # Salt with the partition id so duplicates from across the table don't skew one task.
            rows = rows.repartition(
                num_partitions, key_hash(rows.columns), F.spark_partition_id()
            )
        with overriding(spark, {SHUFFLE_PARTITIONS: str(num_partitions)}):
            yield rows
