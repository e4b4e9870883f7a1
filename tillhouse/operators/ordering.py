"""Global row numbers and running sums without a single-partition window.

Rows are range-partitioned, sorted and materialized, which keeps the partitions stable even if an
executor is lost later. Each partition then needs only the total of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize

# `monotonically_increasing_id` stores the row index within a partition in its lowest 33 bits.
_PARTITION_ROW_MASK = 2**33 - 1


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global row number starting at 1. `order_by` must have no ties."""
    sorted_df = _sort_into_partitions(df, order_by)
    return sorted_df.withColumn(output_col, _global_row_number(sorted_df)).drop(
        "_block", "_row"
    )


def with_running_sum(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value_col: str,
    row_number_col: str,
    running_sum_col: str,
) -> tuple[DataFrame, Decimal | int]:
    """Add a global row number and a running sum of `value_col`; also return the grand total."""
    sorted_df = _sort_into_partitions(df, order_by)
    offset, total = _compute_partition_offsets(sorted_df, F.sum(value_col))
    running_window = (
        Window.partitionBy("_block")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sum = F.coalesce(F.sum(value_col).over(running_window), F.lit(0))
    result = sorted_df.withColumns(
        {
            row_number_col: _global_row_number(sorted_df),
            running_sum_col: offset + local_sum,
        }
    )
    return result.drop("_block", "_row"), total


def _sort_into_partitions(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_index = F.monotonically_increasing_id().bitwiseAND(_PARTITION_ROW_MASK)
    return materialize(
        sorted_df.withColumns({"_block": F.spark_partition_id(), "_row": row_index})
    )


def _global_row_number(sorted_df: DataFrame) -> Column:
    offset, _ = _compute_partition_offsets(sorted_df, F.count("*"))
    return offset + F.col("_row") + 1


def _compute_partition_offsets(
    sorted_df: DataFrame, agg_expr: Column
) -> tuple[Column, Decimal | int]:
    """Return the total of `agg_expr` over each row's preceding partitions, and the grand total.

    Collects one value per partition, so the result is bounded by the shuffle partition count.
    """
    totals = sorted_df.groupBy("_block").agg(agg_expr.alias("total"))
    by_partition = dict(totals.collect())
    ordered_totals = (
        by_partition.get(partition_id) or 0
        for partition_id in range(max(by_partition, default=0) + 1)
    )
    offsets = list(accumulate(ordered_totals, initial=0))
    data_type = totals.schema["total"].dataType.simpleString()
    offsets_array = F.from_json(
        F.lit(f"[{','.join(map(str, offsets))}]"), f"array<{data_type}>"
    )
    return offsets_array[F.col("_block")], offsets[-1]
