"""Query plan tests for the scans, joins and shuffles that determine cost at scale."""

from __future__ import annotations

import re

import pytest

from tests.support import (
    make_landing_row,
    largest_partition_share,
    get_query_plan,
    write_parquet_file,
)
from tillhouse.operators.numbering import COMPACT_IDS, DERIVED_IDS
from tillhouse.reports import leaders
from tillhouse.schema import BRAND, FACT, LANDING_COLUMNS
from tillhouse.sources.folders import create_empty_df
from tillhouse.sources.tables import StoredStar, read_landing
from tillhouse.warehouse import marts
from tillhouse.warehouse.cleaning import parse_sales, without_copies
from tillhouse.warehouse.dimensions import members
from tillhouse.warehouse.facts import denormalize_sales, build_fact_rows
from tillhouse.warehouse.links import make_hash_resolver


def get_scanned_columns(plan: str, table: str) -> list[set[str]]:
    """Return the columns read by each scan of a table."""
    schemas = re.findall(
        rf"{table}\.parquet\]\n(?:PushedFilters.*\n)?ReadSchema: (.*)", plan
    )
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def get_pre_shuffle_operators(plan: str, table: str) -> list[str]:
    """Return the operators between a table scan and the first shuffle."""
    pre_shuffle_plan = plan.split(f"{table}.parquet]")[1].split(") Exchange")[0]
    return re.findall(r"^\(\d+\) (\w+)", pre_shuffle_plan, re.MULTILINE)


@pytest.mark.parametrize(
    "mart, columns",
    [
        (marts.product_mart, "product_id total_price quantity"),
        (marts.customer_mart, "customer_id total_price"),
        (marts.date_mart, "sale_date total_price quantity"),
        (marts.store_mart, "store_id total_price quantity"),
        (marts.supplier_mart, "supplier_id product_id total_price quantity"),
        (marts.seller_mart, "seller_id customer_id total_price quantity"),
    ],
)
def test_mart_prunes_columns_and_aggregates_before_shuffle(
    spark, sample, no_broadcast, mart, columns
):
    plan = get_query_plan(mart(StoredStar(spark, sample)))
    assert get_scanned_columns(plan, FACT.stored_name) == [set(columns.split())]
    assert get_pre_shuffle_operators(plan, FACT.stored_name)[-1] == "HashAggregate"
    assert "Broadcast" not in plan


def test_dimension_scan_prunes_columns_and_pushes_down_filter(spark, sample):
    plan = get_query_plan(members(parse_sales(read_landing(spark, sample)), BRAND))
    assert get_scanned_columns(plan, "raw_sales") == [{"product_brand"}]
    assert "PushedFilters: [IsNotNull(product_brand)]" in plan


def build_hash_resolvers(spark) -> dict:
    return {
        t: make_hash_resolver(t, create_empty_df(spark, t.schema), DERIVED_IDS)
        for t in FACT.parents
    }


def test_id_assignment_does_not_shuffle_sales(spark, sample, no_broadcast):
    sales_df = parse_sales(read_landing(spark, sample))
    plan = get_query_plan(
        build_fact_rows(sales_df, build_hash_resolvers(spark), COMPACT_IDS)
    )
    sales_columns, offset_columns = get_scanned_columns(plan, "raw_sales")
    assert "product_description" not in sales_columns and not offset_columns & set(
        LANDING_COLUMNS
    )
    # The only join looks up per-file offsets, and the only shuffles compute those offsets.
    sales_plan, offsets_plan = plan.split("\n\n")[0].split("BroadcastExchange")
    assert sales_plan.count("Join") == 1 and not re.search(
        "Exchange|Sort|Window", sales_plan
    )
    assert offsets_plan.count("Exchange") == 2


def test_duplicate_sales_get_unique_ids_without_partition_skew(spark, tmp_path):
    for part in range(8):
        write_parquet_file(
            tmp_path / f"raw_sales.parquet/{part}.parquet",
            "raw_sales",
            [make_landing_row()] * 500,
        )
    sales_df = parse_sales(read_landing(spark, str(tmp_path)))
    fact_df = build_fact_rows(sales_df, build_hash_resolvers(spark), COMPACT_IDS)
    assert sorted(row.sale_id for row in fact_df.collect()) == list(range(1, 4001))
    assert largest_partition_share(fact_df) <= 1 / 2


def test_large_dimensions_are_never_broadcast(spark, sample, no_broadcast):
    assert "Broadcast" not in get_query_plan(
        denormalize_sales(StoredStar(spark, sample))
    )


def test_deduplication_aggregates_before_shuffle_without_sorting(spark, sample):
    operators = get_pre_shuffle_operators(
        get_query_plan(without_copies(read_landing(spark, sample))), "raw_sales"
    )
    assert operators[-1] == "HashAggregate" and "Sort" not in operators


def test_top_customers_avoids_global_sort(spark, sample):
    plan = get_query_plan(leaders.top_customers(spark, sample))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
