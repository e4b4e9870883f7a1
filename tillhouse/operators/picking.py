"""Deduplication and top-N selection without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_max_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the maximum row per key by `order_by`, then the other columns, with nulls lowest.

    All remaining columns act as tiebreakers, so the result does not depend on input order.
    """
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_by)]
    max_rows = df.groupBy(*key_cols).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_best")
    )
    return max_rows.select(*key_cols, "_best.*")


def get_most_complete_row_per_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the row with the fewest nulls per key; ties go to the most frequent, then greatest.

    Duplicates are counted first with a hash aggregate, which leaves few rows to sort.
    """
    non_null_count_sql = " + ".join(
        f"int(`{name}` IS NOT NULL)" for name in df.columns if name not in key_cols
    )
    if not non_null_count_sql:
        return df.distinct()
    row_counts = df.groupBy(df.columns).agg(F.count("*").alias("_copies"))
    score_cols = ["_filled", "_copies"]
    scored = row_counts.withColumn("_filled", F.expr(non_null_count_sql))
    return get_max_row_per_key(scored, key_cols, score_cols).drop(*score_cols)


def get_top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first `n` rows by `order_by`, with a leading `rank` column that starts at 1."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def get_top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, ranked from 1.

    Spark applies the limit in every task before the shuffle, so a large group shuffles few rows.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)
