"""Star schema build tests: attribute survivorship, ids, load order, reruns and validation."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_unique_key,
    to_multiset,
    fetch_reference_rows,
    make_landing_row,
    settings,
    write_tables,
)
from tillhouse.plans import star as jobs
from tillhouse.plans.cleaning import quarantine_raw_sales
from tillhouse.schema import FACT, PRODUCT, SELLER, STAR_TABLES, STORE, SUPPLIER
from tillhouse.sources.folders import Folder
from tillhouse.sources.tables import StoredStar, read_landing
from tillhouse.warehouse.cleaning import parse_sales
from tillhouse.warehouse.facts import denormalize_sales

KEY_COLUMNS = [table.key for table in STAR_TABLES]


def collect_star_tables(star) -> dict:
    return {table: to_multiset(df) for table, df in star.items()}


@pytest.fixture(scope="module")
def built(spark, awkward_tables, tmp_path_factory):
    out_dir = str(tmp_path_factory.mktemp("star"))
    jobs.build_star_schema(spark, awkward_tables, out_dir)
    return StoredStar(spark, out_dir)


@pytest.mark.parametrize("tables", ["sample", "awkward_tables"])
@pytest.mark.parametrize(
    "job, table, versions",
    [
        (jobs.build_dim_seller, SELLER, "seller_versions"),
        (jobs.build_dim_supplier, SUPPLIER, "supplier_versions"),
        (jobs.build_dim_store, STORE, "store_versions"),
        (jobs.build_dim_product, PRODUCT, "product_versions"),
    ],
)
def test_dimension_keeps_one_source_version_per_natural_key(
    spark, request, tables, job, table, versions
):
    source_dir = request.getfixturevalue(tables)
    dimension_df = job(spark, source_dir)
    attributes_df = dimension_df.drop(*KEY_COLUMNS)
    candidates = fetch_reference_rows(source_dir, versions)
    key_indices = [attributes_df.columns.index(name) for name in table.natural_key]
    assert_unique_key(dimension_df, table.key)
    assert set(to_multiset(attributes_df)) <= set(candidates)
    expected_keys = {tuple(row[index] for index in key_indices) for row in candidates}
    assert to_multiset(attributes_df.select(*table.natural_key)) == to_multiset(
        expected_keys
    )


def test_written_tables_match_declared_schemas(built):
    for table in STAR_TABLES:
        assert built.store.read(table.name).dtypes == list(table.types.items())


def test_star_is_independent_of_input_row_order(spark, awkward_tables, built, out):
    shuffled_df = (
        read_landing(spark, awkward_tables)
        .repartition(5)
        .sortWithinPartitions(F.rand(1))
    )
    conf_overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, conf_overrides):
        rebuilt = jobs.write_star(parse_sales(shuffled_df), Folder(spark, out))
    assert collect_star_tables(rebuilt) == collect_star_tables(built)


def test_accepted_only_excludes_quarantined_rows(spark, tmp_path, out):
    rows = [
        make_landing_row(
            product_name="Ball", product_price="2.504", sale_quantity="10"
        ),
        make_landing_row(product_name="Rope", product_price="n/a"),
        make_landing_row(product_name="Bone", product_size="x" * 21),
    ]
    quarantine_raw_sales(spark, write_tables(tmp_path, raw_sales=rows), out)
    jobs.build_star_schema(spark, out, out, accepted_only=True)
    sales_df = denormalize_sales(StoredStar(spark, out)).select(
        "product_name", "total_price"
    )
    assert to_multiset(sales_df) == to_multiset([("Ball", Decimal("25.04"))])


def test_compact_ids_fit_32_bit_columns(spark, sample, out):
    jobs.build_star_schema(spark, sample, out, compact_ids=True)
    id_columns = [FACT.key, *(parent.key for parent in FACT.parents)]
    assert (
        max(StoredStar(spark, out)[FACT].agg(*map(F.max, id_columns)).first()) < 2**31
    )
