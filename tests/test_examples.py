"""Tests for the audits, reports and marts, using small hand-computed examples."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.support import to_multiset, make_landing_row, write_tables
from tillhouse.quality.loads import check_load_volumes
from tillhouse.quality.sales import check_double_bookings
from tillhouse.reports.customers import cohort_retention, customer_rfm
from tillhouse.reports.leaders import product_revenue_ranking
from tillhouse.reports.returns import match_returns
from tillhouse.reports.rollups import sales_cube
from tillhouse.reports.trends import sales_trend


def make_sale_line(day: int, quantity: int, customer_id: int | None = 1) -> dict:
    """Build a January 2024 sale line for product 1 in store 1, with a unit price of 2.50."""
    return {
        "sale_date": date(2024, 1, day),
        "quantity": quantity,
        "total_price": quantity * Decimal("2.50"),
        "customer_id": customer_id,
        "product_id": 1,
        "store_id": 1,
    }


def write_sales_tables(directory, *lines: dict) -> str:
    return write_tables(
        directory,
        wh_fact=[sale | {"sale_id": sale_id} for sale_id, sale in enumerate(lines)],
        wh_product=[{"product_id": 1}],
        wh_store=[{"store_id": 1}],
        wh_location=[],
    )


def test_load_volume_check_flags_anomalies_against_weekday_baseline(spark, tmp_path):
    baseline = {day: 30 if day % 7 == 0 else 10 for day in range(1, 32)}
    row_counts = baseline | {21: 10, 23: 0, 25: 20}
    rows = [
        make_landing_row(day) for day, count in row_counts.items() for _ in range(count)
    ]
    volumes = check_load_volumes(
        spark, write_tables(tmp_path, raw_sales=rows)
    ).collect()
    assert len(volumes) == 31
    assert {row.load_date.day: row[1:] for row in volumes if row.status != "ok"} == {
        21: (10, 30, "low"),
        23: (0, 10, "missing"),
        25: (20, 10, "high"),
    }


def test_load_volume_check_reports_every_missing_day_through_as_of_date(
    spark, tmp_path
):
    journal = [make_landing_row(day) for day in range(1, 8)] * 10
    source = write_tables(
        tmp_path, load_journal=journal, raw_sales=[make_landing_row(50)] * 20
    )
    volumes = sorted(check_load_volumes(spark, source, as_of="2024-02-20").collect())
    assert [row.status for row in volumes] == ["ok"] * 7 + ["missing"] * 42 + [
        "high",
        "missing",
    ]


def test_returns_match_latest_prior_purchase(spark, tmp_path):
    lines = [
        make_sale_line(2, -1),
        make_sale_line(3, 2),
        make_sale_line(5, 1),
        make_sale_line(9, -2),
        make_sale_line(10, -1),
        make_sale_line(11, 5),
    ]
    returns_df = match_returns(
        spark,
        write_sales_tables(
            tmp_path, *lines, make_sale_line(12, -1, None), make_sale_line(12, -1, 2)
        ),
    )
    assert {
        row.sale_id: (row.days_kept, row.status) for row in returns_df.collect()
    } == {
        0: (None, "no_purchase"),
        3: (4, "matched"),
        4: (5, "exceeds_purchases"),
        6: (None, "untraceable"),
        7: (None, "no_purchase"),
    }


def test_double_booking_check_treats_nulls_as_equal(spark, tmp_path):
    source = write_sales_tables(
        tmp_path, make_sale_line(1, 2), *[make_sale_line(1, 2, None)] * 3
    )
    duplicates_df = check_double_bookings(spark, source)
    assert to_multiset(
        duplicates_df.select("first_sale_id", "bookings", "surplus_revenue")
    ) == {(1, 3, 10): 1}


@pytest.fixture(scope="module")
def ledger(tmp_path_factory) -> str:
    """Write a warehouse with six sales totalling 100 across three products and three customers."""
    columns = ("customer_id", "product_id", "sale_date", "quantity", "total_price")
    sales = [
        (1, 1, date(2023, 1, 10), 4, Decimal(40)),
        (1, 2, date(2023, 1, 10), 1, Decimal(5)),
        (2, 1, date(2023, 1, 20), 1, Decimal(10)),
        (3, 3, date(2023, 12, 31), 5, Decimal(5)),
        (1, 1, date(2024, 1, 5), 3, Decimal(30)),
        (2, 2, None, 2, Decimal(10)),
    ]
    products = [
        (1, Decimal(10), "Dogs"),
        (2, Decimal(5), "Dogs"),
        (3, Decimal(1), None),
    ]
    sale_dates = {sale[2] for sale in sales} - {None}
    return write_tables(
        tmp_path_factory.mktemp("ledger"),
        wh_fact=[
            dict(zip(columns, sale), sale_id=i, store_id=1, supplier_id=1)
            for i, sale in enumerate(sales)
        ],
        wh_product=[
            dict(zip(("product_id", "product_price", "pet_category"), p))
            for p in products
        ],
        wh_date=[
            {"date": day, "month": day.month, "year": day.year} for day in sale_dates
        ],
        wh_store=[{"store_id": 1, "location_id": 1}],
        wh_location=[{"location_id": 1, "store_country": "Peru"}],
        wh_supplier=[{"supplier_id": 1, "name": "Acme"}],
    )


def test_rfm_scores_customers_by_relative_rank(spark, ledger):
    assert sorted(customer_rfm(spark, ledger).collect()) == [
        (1, 0, 2, 75, 4, 4, 4),
        (2, 350, 1, 10, 1, 1, 2),
        (3, 5, 1, 5, 2, 1, 1),
    ]


def test_sales_trend_lags_by_calendar_month_not_by_row(spark, ledger):
    assert sorted(sales_trend(spark, ledger).collect()) == [
        (2023, 1, 55, None, None, None, 55, 60),
        (2023, 12, 5, None, None, None, 60, 60),
        (2024, 1, 30, 5, 55, 30 / 55, 30, 30),
    ]


def test_sales_cube_distinguishes_null_year_from_grand_total(spark, ledger):
    cube_df = sales_cube(spark, ledger)
    by_year_df = cube_df.filter("NOT by_country AND NOT by_pet").drop(
        "by_country", "by_pet"
    )
    assert to_multiset(by_year_df) == to_multiset(
        [
            (True, 2023, None, None, 4, 60, 11),
            (True, 2024, None, None, 1, 30, 3),
            (True, None, None, None, 1, 10, 2),
            (False, None, None, None, 6, 100, 16),
        ]
    )
    by_pet_df = cube_df.filter("NOT by_year AND by_country AND by_pet").select(
        cube_df.columns[4:]
    )
    assert to_multiset(by_pet_df) == to_multiset(
        [("Peru", "Dogs", 5, 95, 11), ("Peru", "Unknown", 1, 5, 5)]
    )


def test_cohort_retention_reports_share_of_returning_customers(spark, ledger):
    assert sorted(cohort_retention(spark, ledger).collect()) == [
        (date(2023, 1, 1), 0, 2, 2, 1.0, 55),
        (date(2023, 1, 1), 12, 1, 2, 0.5, 30),
        (date(2023, 12, 1), 0, 1, 1, 1.0, 5),
    ]


def test_abc_class_uses_cumulative_share_of_higher_ranked_products(spark, ledger):
    assert sorted(product_revenue_ranking(spark, ledger).collect()) == [
        (1, 80, 1, 80, "A"),
        (2, 15, 2, 95, "B"),
        (3, 5, 3, 100, "C"),
    ]
