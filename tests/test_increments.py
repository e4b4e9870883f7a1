"""Tests that incremental jobs preserve existing data and process each load exactly once."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    TABLE_SCHEMAS,
    assert_matches_sql_definition,
    assert_unique_key,
    to_multiset,
    list_data_files,
    make_landing_row,
    simulate_interrupted_overwrite,
    get_query_plan,
    stopping_at,
    write_tables,
)
from tillhouse.errors import IntegrityError
from tillhouse.operators.numbering import MAX_ID
from tillhouse.operators.stacking import create_literal_df
from tillhouse.plans import refresh
from tillhouse.plans.archive import archive_old_sales
from tillhouse.plans.comparison import diff_rebuilt_dimensions
from tillhouse.plans.loads import LOADS_SCHEMA, find_new_loads
from tillhouse.plans.merge import merge_raw_into_warehouse
from tillhouse.plans.upkeep import upsert_dim_product
from tillhouse.schema import BRAND, DATE, FACT, PRODUCT
from tillhouse.sources.tables import StoredStar, read_landing
from tillhouse.warehouse.free_ids import find_free_id_ranges
from tillhouse.warehouse.links import build_key_lookup

DAYS = [date(2023, 11, 5), date(2023, 12, 5)]
EXISTING_TABLES = dict.fromkeys(TABLE_SCHEMAS, []) | {
    "wh_brand": [
        {"brand_id": 4, "brand_name": "Acme"},
        {"brand_id": 2, "brand_name": "Acme"},
    ],
    "wh_product": [
        {
            "product_id": 7,
            "product_name": "Ball",
            "product_material": "Felt",
            "product_reviews": 1,
        },
        {"product_id": 3, "product_name": "Ball"},
    ],
    "wh_date": [{"date": day, "month": day.month, "year": day.year} for day in DAYS],
    "wh_fact": [
        {
            "sale_id": 1,
            "sale_date": DAYS[0],
            "total_price": Decimal(10),
            "product_id": 7,
        },
        {
            "sale_id": 2,
            "sale_date": DAYS[1],
            "total_price": Decimal(20),
            "product_id": 900_000,
        },
    ],
}


def make_raw_sale(load_id: int, product_name: str, **values) -> dict:
    return make_landing_row(
        load_id, product_name=product_name, sale_quantity="1", **values
    )


@pytest.mark.parametrize("seen, joined", [([1, 2], False), ([2, 4], True)])
def test_find_new_loads_filters_by_range_and_joins_only_if_interleaved(
    spark, tmp_path, seen, joined
):
    source = write_tables(
        tmp_path, raw_sales=[make_landing_row(load_id) for load_id in range(1, 6)] * 2
    )
    processed_loads_df = create_literal_df(
        spark, [(load_id, 2) for load_id in seen], LOADS_SCHEMA
    )
    new_loads = find_new_loads(read_landing(spark, source), processed_loads_df)
    expected = {(load_id,): 2 for load_id in range(1, 6) if load_id not in seen}
    assert to_multiset(new_loads.rows.select("load_id")) == expected
    assert to_multiset(new_loads.loads) == to_multiset(
        (*key, count) for key, count in expected.items()
    )
    assert "GreaterThanOrEqual(load_id" in get_query_plan(new_loads.rows)
    assert ("Join" in get_query_plan(new_loads.rows)) == joined


@pytest.mark.parametrize("job", [refresh.refresh_mart_date, merge_raw_into_warehouse])
def test_rows_added_to_processed_load_raise_integrity_error(spark, tmp_path, out, job):
    source = write_tables(
        tmp_path / "stored",
        **EXISTING_TABLES | {"raw_sales": [make_raw_sale(1, "Ball")]},
    )
    job(spark, source, out)
    with pytest.raises(IntegrityError, match="from 1 to 3 rows"):
        job(
            spark,
            source,
            out,
            landing=write_tables(
                tmp_path / "later", raw_sales=[make_landing_row()] * 3
            ),
        )


def test_rows_without_load_id_raise_value_error(spark, tmp_path, out):
    source = write_tables(tmp_path, **EXISTING_TABLES | {"raw_sales": [{"id": "1"}]})
    with pytest.raises(ValueError, match="need a load_id"):
        refresh.refresh_mart_date(spark, source, out)


@pytest.mark.parametrize(
    "held, first, last",
    [
        ([], 1, MAX_ID),
        ([-5, 3, 40], 41, MAX_ID),
        ([-(2**63), 9, MAX_ID - 1], 10, MAX_ID - 2),
    ],
)
def test_free_id_range_avoids_existing_ids(spark, tmp_path, held, first, last):
    source = write_tables(
        tmp_path, wh_brand=[{"brand_id": brand_id} for brand_id in held]
    )
    id_range = find_free_id_ranges(StoredStar(spark, source), [BRAND])[BRAND]
    assert (id_range.first, id_range.last) == (first, last)


def test_refresh_rewrites_only_affected_partitions_and_applies_each_load_once(
    spark, tmp_path, out
):
    initial_rows = [make_raw_sale(1, "Ball", sale_date="1/9/2024", product_price="5")]
    late_rows = [
        make_raw_sale(2, "Ball", sale_date="12/30/2023", product_price="7")
    ] * 2
    source = write_tables(
        tmp_path / "first", **EXISTING_TABLES | {"raw_sales": initial_rows}
    )
    updated_source = write_tables(
        tmp_path / "later", **EXISTING_TABLES | {"raw_sales": initial_rows + late_rows}
    )

    refresh.refresh_mart_date(spark, source, out)
    files_before = list_data_files(f"{out}/mart_date.parquet")
    with stopping_at("write_batch", refresh.PROCESSED_LOADS_TABLE):
        refresh.refresh_mart_date(spark, updated_source, out)
    for _ in range(2):
        assert_matches_sql_definition(
            refresh.refresh_mart_date(spark, updated_source, out),
            updated_source,
            "refreshed_months",
        )
    changed_files = files_before ^ list_data_files(f"{out}/mart_date.parquet")
    assert {path.parent.name for path in changed_files} == {"month=12"}


def test_upsert_updates_only_review_metrics_and_is_idempotent(spark, tmp_path, out):
    rows = [
        make_raw_sale(2, "Ball", product_reviews="5", product_material="Steel"),
        make_raw_sale(1, "Ball", product_reviews="9"),
        make_raw_sale(1, "Rope", product_brand="Acme", product_material="Hemp"),
    ]
    source = write_tables(tmp_path / "stored", **EXISTING_TABLES | {"raw_sales": rows})
    first_run_rows = upsert_dim_product(spark, source, out).collect()
    assert {r.stored_id: r.outcome for r in first_run_rows} == {
        7: "updated",
        3: "updated",
        None: "inserted",
    }
    assert to_multiset(upsert_dim_product(spark, source, out)) == to_multiset(
        first_run_rows
    )

    products_df = StoredStar(spark, out)[PRODUCT]
    assert to_multiset(
        products_df.select("product_material", "product_reviews", "brand_id")
    ) == to_multiset([("Felt", 5, None), (None, 5, None), ("Hemp", None, 2)])
    assert max(row.product_id for row in products_df.collect()) > 900_000
    rerun_df = upsert_dim_product(spark, out, str(tmp_path / "again"), landing=source)
    assert {row.outcome for row in rerun_df.collect()} == {"unchanged"}
    assert to_multiset(StoredStar(spark, tmp_path / "again")[PRODUCT]) == to_multiset(
        products_df
    )


def test_upsert_preserves_earlier_inserts_after_interrupted_run(spark, tmp_path, out):
    source = write_tables(
        tmp_path / "stored",
        **EXISTING_TABLES | {"raw_sales": [make_raw_sale(1, "Rope")]},
    )
    next_landing = write_tables(
        tmp_path / "later", raw_sales=[make_raw_sale(2, "Bone")]
    )
    first_run_rows = to_multiset(
        upsert_dim_product(spark, source, out).select("product_id", "product_name")
    )
    with stopping_at(
        "replace",
        PRODUCT.name,
        skip=1,
        wreck=simulate_interrupted_overwrite(PRODUCT.name),
    ):
        upsert_dim_product(spark, source, out, landing=next_landing)

    retry_df = upsert_dim_product(spark, source, out, landing=next_landing)
    assert first_run_rows < to_multiset(retry_df.select("product_id", "product_name"))
    inserted_df = retry_df.filter("outcome = 'inserted'").select(
        "product_name", "stored_id"
    )
    assert to_multiset(inserted_df) == to_multiset([("Rope", None), ("Bone", None)])
    assert_unique_key(retry_df, "product_id")


def test_archive_includes_referenced_dimension_rows_after_interrupted_run(
    spark, tmp_path, out
):
    products = [{"product_id": 7, "brand_id": 4}, {"product_id": 3, "brand_id": 4}]
    source = write_tables(
        tmp_path / "stored", **EXISTING_TABLES | {"wh_product": products}
    )
    with stopping_at("replace", BRAND.stored_name):
        archive_old_sales(spark, source, out)
    archive_old_sales(spark, source, out, cutoff="2023-12-05")

    def read_primary_keys(subdir: str) -> list[set]:
        star = StoredStar(spark, f"{out}/{subdir}")
        return [
            {row[0] for row in star[table].collect()}
            for table in (FACT, PRODUCT, BRAND, DATE)
        ]

    assert read_primary_keys("archive") == [{1}, {7}, {4}, {DAYS[0]}]
    assert read_primary_keys("active") == [{2}, {3}, {2, 4}, {DAYS[1]}]


@pytest.mark.parametrize("tables", ["sample", "awkward_tables", "empty_tables"])
def test_diff_maps_stored_ids_to_rebuilt_ids_by_natural_key(
    spark, request, tables, out
):
    source = request.getfixturevalue(tables)
    diff_df = diff_rebuilt_dimensions(spark, source, out)
    assert_matches_sql_definition(diff_df.drop("rebuilt_id"), source, "rebuilt_members")
    stored_keys, rebuilt_keys = (
        {
            row[-1]: row[:-1]
            for row in build_key_lookup(PRODUCT, star[PRODUCT]).collect()
        }
        for star in (StoredStar(spark, source), StoredStar(spark, out))
    )
    product_rows = diff_df.filter(
        "dimension = 'product' AND outcome <> 'dropped'"
    ).collect()
    assert {row.rebuilt_id for row in product_rows} == rebuilt_keys.keys()
    matched_rows = [row for row in product_rows if row.outcome == "kept"]
    assert all(
        stored_keys[row.stored_id] == rebuilt_keys[row.rebuilt_id]
        for row in matched_rows
    )
