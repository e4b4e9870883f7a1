"""Tests for repairing key constraint violations in a stored star schema."""

from __future__ import annotations

from tests.support import to_multiset
from tillhouse.plans.repair import repair_star
from tillhouse.schema import FACT, PRODUCT, STORE
from tillhouse.sources.tables import StoredStar
from tillhouse.warehouse.facts import denormalize_sales


def test_repair_preserves_measures_and_dimension_attributes(spark, awkward_tables, out):
    repair_star(spark, awkward_tables, out)
    stars = StoredStar(spark, awkward_tables), StoredStar(spark, out)
    before, after = (
        {
            row.sale_id: row
            for row in denormalize_sales(star).drop(PRODUCT.key, STORE.key).collect()
        }
        for star in stars
    )
    assert before.keys() == after.keys()
    changes = {
        pair
        for key in before
        for pair in zip(before[key], after[key])
        if len({*pair}) > 1
    }
    assert changes == {(None, "Missing 777")}


def test_repair_remaps_sales_of_merged_stores_to_smallest_id(
    spark, awkward_tables, no_broadcast, out
):
    repairs_df = (
        repair_star(spark, awkward_tables, out)
        .filter("table_name = 'dim_store'")
        .dropna()
    )
    id_map = {int(row.row_key): row.merged_into for row in repairs_df.collect()}
    original = StoredStar(spark, awkward_tables)
    repaired = StoredStar(spark, out)
    expected = [
        (s.sale_id, id_map.get(s.store_id, s.store_id))
        for s in original[FACT].collect()
    ]
    assert id_map
    assert to_multiset(repaired[FACT].select("sale_id", "store_id")) == to_multiset(
        expected
    )


def test_repair_is_idempotent(spark, sample, out):
    assert not repair_star(spark, sample, out).isEmpty()
    assert repair_star(spark, out).isEmpty()
