"""Test approximate aggregations against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tests.support import run_duckdb_query
from tillhouse.quality.landed import profile_raw_columns
from tillhouse.reports import estimates
from tillhouse.schema import FACT, LANDING_COLUMNS


@pytest.fixture(params=["large_sample", "awkward_tables", "empty_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_profile_is_exact_except_for_distinct_counts(spark, tables):
    agg_exprs = ", ".join(
        f"[count(*) - count({c}), count(*) FILTER ({c} = ''),"
        f" max(length({c})), count(DISTINCT {c})]"
        for c in LANDING_COLUMNS
    )
    exact = dict(
        zip(
            LANDING_COLUMNS,
            run_duckdb_query(tables, f"SELECT {agg_exprs} FROM raw_sales").fetchone(),
        )
    )
    profile = profile_raw_columns(spark, tables).collect()
    assert sorted(row.column_name for row in profile) == sorted(exact)
    for name, *metrics, distinct_count in profile:
        assert metrics == exact[name][:3]
        assert distinct_count == pytest.approx(exact[name][3], rel=0.05)


def test_distinct_buyers_are_within_five_percent(spark, tables):
    query = """
        SELECT store_id, date_trunc('month', sale_date)::DATE AS sale_month,
            count(*), count(DISTINCT customer_id)
        FROM wh_fact
        WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND sale_date IS NOT NULL
        GROUP BY CUBE (store_id, sale_month)
    """
    exact = {row[:2]: row[2:] for row in run_duckdb_query(tables, query).fetchall()}
    estimated = {
        row[:2]: row[2:]
        for row in estimates.approx_distinct_buyers(spark, tables).collect()
    }
    assert estimated == {
        key: (n_sales, pytest.approx(n_buyers, rel=0.05))
        for key, (n_sales, n_buyers) in exact.items()
    }


def test_percentiles_are_observed_totals_within_rank_tolerance(spark, tables):
    query = """
        SELECT store_id, list(total_price ORDER BY total_price)
        FROM wh_fact JOIN wh_store USING (store_id)
        WHERE total_price IS NOT NULL
        GROUP BY store_id
    """
    exact = dict(run_duckdb_query(tables, query).fetchall())
    estimated = estimates.approx_check_quantiles(spark, tables).collect()
    assert {row.store_id: row.sales for row in estimated} == {
        key: len(totals) for key, totals in exact.items()
    }
    for store_id, n_sales, *percentiles in estimated:
        assert percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = bisect_left(exact[store_id], value) + 1
            max_rank = bisect_right(exact[store_id], value)
            tolerance = 0.005 * n_sales + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * n_sales <= max_rank + tolerance


def test_hot_keys_include_frequent_keys_and_exclude_rare_keys(spark, tables):
    query = " UNION ALL ".join(
        f"SELECT '{table.key}', {table.key}, count(*) FROM wh_fact GROUP BY 2"
        for table in FACT.parents
    )
    exact = {row[:2]: row[2] for row in run_duckdb_query(tables, query).fetchall()}
    n_sales = sum(exact.values()) / len(FACT.parents)
    estimated = {
        row[:2]: row[2] for row in estimates.approx_hot_keys(spark, tables).collect()
    }
    assert {
        key for key, row_count in exact.items() if row_count >= 0.01 * n_sales
    } <= estimated.keys()
    for key, row_count in estimated.items():
        assert exact[key] >= 0.005 * n_sales
        assert abs(row_count - exact[key]) <= 0.0025 * n_sales
