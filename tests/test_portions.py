"""Tests that partition sizes stay bounded as a table grows."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import to_multiset, settings
from tillhouse.operators.portions import in_portions
from tillhouse.plans import cleaning
from tillhouse.warehouse.cleaning import without_copies


def max_partition_rows(df: DataFrame) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_deduplication_splits_large_row_group_across_tasks(
    spark, tmp_path, out, monkeypatch
):
    metadata_exprs = "id AS load_id", "TIMESTAMP_NTZ '2024-01-01' AS loaded_at"
    raw_df = spark.range(450_000, numPartitions=1).selectExpr(
        "string(id % 1000) AS id", *metadata_exprs
    )
    raw_df.write.parquet(f"{tmp_path}/in/raw_sales.parquet")
    max_partition_sizes = []

    def deduplicate_spy(landing_df):
        max_partition_sizes.append(max_partition_rows(landing_df))
        return without_copies(landing_df)

    monkeypatch.setattr(cleaning, "without_copies", deduplicate_spy)
    deduped_df = cleaning.drop_resent_rows(spark, f"{tmp_path}/in", out)
    expected = to_multiset((str(i), i, 450) for i in range(1000))
    assert to_multiset(deduped_df.select("id", "first_load_id", "copies")) == expected
    assert max(max_partition_sizes) <= 200_000


@pytest.mark.parametrize("size", [0, 10_000, 40_000])
def test_shuffle_partitions_scale_with_row_count(spark, size):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        original_conf = spark.conf.getAll
        with in_portions(spark.range(size, numPartitions=20), rows_per_task=1000) as df:
            assert df.count() == size
            assert (
                max_partition_rows(df.selectExpr("string(id)").distinct()) or 0
            ) < 1200
        assert spark.conf.getAll == original_conf
