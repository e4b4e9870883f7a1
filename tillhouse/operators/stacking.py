"""Helpers for unioning DataFrames and unpivoting groups of columns into rows."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from functools import cache, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that a cube or rollup has a grand total even for empty input."""
    null_row = df.sparkSession.range(1, numPartitions=1).select()
    return df.unionByName(null_row, allowMissingColumns=True)


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one row per record; values are columns or literals."""
    return F.inline(_to_struct_array(records))


def aggregate_to_rows(
    df: DataFrame, records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Return one row per record of aggregates and literals, computed in one pass over `df`."""
    return df.agg(_to_struct_array(records).alias("records")).select(
        F.inline("records")
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame of literal rows that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(struct_type.names, row)) for row in rows])
    return spark.tvf.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))


def _to_struct_array(records: Iterable[Mapping[str, object]]) -> Column:
    cached_lit = cache(F.lit)

    def to_struct(record: Mapping[str, object]) -> Column:
        return F.named_struct(
            *chain(*[(cached_lit(name), F.lit(record[name])) for name in record])
        )

    return F.array([to_struct(record) for record in records])
