"""Tests for the models, using holdout data, naive baselines and tables too small to train on."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows, run_duckdb_query, write_tables
from tillhouse.models.categories import predict_missing_category
from tillhouse.models.demand import forecast_category_demand
from tillhouse.models.recommendations import recommend, recommend_products
from tillhouse.models.repeat import predict_repeat_purchase
from tillhouse.models.sales_factors import fit_sales_factors
from tillhouse.models.segments import segment_customers

MODELS = [
    segment_customers,
    forecast_category_demand,
    recommend_products,
    predict_repeat_purchase,
    predict_missing_category,
    fit_sales_factors,
]


@pytest.fixture(params=["sample", "large_sample"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def copy_tables_with_overrides(source: str, target_dir, **queries: str) -> str:
    """Copy the model input tables, replacing those named in `queries` with the query result."""
    for table in ("wh_fact", "wh_product", "wh_category"):
        run_duckdb_query(
            source,
            f"COPY ({queries.get(table, f'FROM {table}')}) TO '{target_dir}/{table}.parquet'",
        )
    return str(target_dir)


def squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def converged_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
    labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    while (
        (new_labels := squared_distances(points, labels).argmin(axis=1)) != labels
    ).any():
        labels = new_labels
    return squared_distances(points, labels).min(axis=1).sum()


def test_segmentation_cost_is_close_to_converged_kmeans(spark, tables):
    segments_df = segment_customers(spark, tables)
    rfm_query = """
        SELECT customer_id, (SELECT max(sale_date) FROM wh_fact) - max(sale_date), count(*),
            coalesce(sum(total_price), 0)
        FROM wh_fact WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1
    """
    assert_same_rows(
        segments_df.drop("segment"), run_duckdb_query(tables, rfm_query).fetchall()
    )
    pdf = segments_df.toPandas()
    total_spent = pdf.total_spent.astype(float).clip(lower=0)
    points = np.column_stack(
        [pdf.recency_days, np.log(pdf.purchases), np.log1p(total_spent)]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = pdf.segment.to_numpy()
    distances = squared_distances(points, labels)

    assert set(labels) == set(range(5))
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    best_cost = min(converged_cost(points, seed) for seed in range(10))
    assert distances[np.arange(len(labels)), labels].sum() <= 1.1 * best_cost


def test_forecast_beats_seasonal_naive_baseline(spark, tables):
    daily_units_query = """
        SELECT category_id, sale_date, sum(quantity)
        FROM wh_fact JOIN wh_product USING (product_id)
        WHERE quantity > 0 AND sale_date IS NOT NULL AND category_id IS NOT NULL GROUP BY ALL
    """
    units = Counter(
        {
            row[:2]: row[2]
            for row in run_duckdb_query(tables, daily_units_query).fetchall()
        }
    )
    holdout_start = max(day for _, day in units) - timedelta(27)
    rows = forecast_category_demand(spark, tables).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (
            category,
            holdout_start + timedelta(n),
            units[category, holdout_start + timedelta(n)],
        )
        for category in {category for category, day in units if day < holdout_start}
        for n in range(28)
    )
    forecast_error = sum(abs(row.forecast_units - row.actual_units) for row in rows)
    baseline_error = sum(
        abs(
            units[
                category, holdout_start + timedelta((day - holdout_start).days % 7 - 7)
            ]
            - actual
        )
        for category, day, actual, _ in rows
    )
    assert forecast_error <= 0.9 * baseline_error


def test_recommendations_beat_popularity_baseline(spark, tables):
    purchases_query = """
        SELECT customer_id, product_name, sale_date > max(sale_date) OVER () - 180
        FROM wh_fact JOIN wh_product USING (product_id)
        WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL AND product_name IS NOT NULL
    """
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    recommendations = defaultdict(dict)
    for customer, item, held_out in run_duckdb_query(
        tables, purchases_query
    ).fetchall():
        (holdout_items if held_out else train_items)[customer].add(item)
    for customer, rank, item in recommend_products(spark, tables).collect():
        recommendations[customer][item] = rank
    buyer_counts = Counter(item for items in train_items.values() for item in items)
    popular_items = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))

    assert recommendations.keys() == train_items.keys()
    hits = baseline_hits = 0
    for customer, items in train_items.items():
        baseline_items = list(
            islice((item for item in popular_items if item not in items), 10)
        )
        assert sorted(recommendations[customer].values()) == list(
            range(1, len(baseline_items) + 1)
        )
        assert all(
            item in buyer_counts and item not in items
            for item in recommendations[customer]
        )
        hits += not holdout_items[customer].isdisjoint(recommendations[customer])
        baseline_hits += not holdout_items[customer].isdisjoint(baseline_items)
    assert hits >= 1.2 * baseline_hits


def test_recommends_exactly_the_unpurchased_items_when_few_remain(
    spark, no_broadcast, monkeypatch
):
    items = [f"item {i:02}" for i in range(40)]
    purchases = {1: items, 2: items[:37], 3: items[:1]}
    rows = [
        (customer, item, 1) for customer in purchases for item in purchases[customer]
    ]
    df = spark.createDataFrame(
        rows, "customer_id bigint, product_name string, times bigint"
    )
    recommendations = recommend(df, count=10).collect()
    assert Counter(row.customer_id for row in recommendations) == {2: 3, 3: 10}
    assert {row.product_name for row in recommendations if row.customer_id == 2} == set(
        items[37:]
    )

    monkeypatch.setattr("tillhouse.models.recommendations.POSITIONS_PER_PART", 8)
    assert_same_rows(recommend(df, count=10), recommendations)


def test_forecast_includes_full_bulk_order_within_level_window(spark, tmp_path):
    start = date(2023, 1, 1)
    units = [1] * 42 + [141] + [1] * 41
    sales = [
        {
            "sale_id": i,
            "product_id": 1,
            "quantity": quantity,
            "sale_date": start + timedelta(i),
        }
        for i, quantity in enumerate(units)
    ]
    source = write_tables(
        tmp_path, wh_fact=sales, wh_product=[{"product_id": 1, "category_id": 1}]
    )
    for days, expected_level in ((14, 11), (7, 1)):
        rows = forecast_category_demand(spark, source, level_days=days).collect()
        assert sum(row.forecast_units for row in rows) == pytest.approx(
            28 * expected_level
        )


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_repeat_purchase_model_meets_auc_and_brier_score_baselines(spark, tables):
    history_query = """
        SELECT customer_id, max(sale_date) FILTER (NOT held_out) AS last_sale,
            bool_or(held_out) AS came_back
        FROM (
            SELECT *, sale_date > max(sale_date) OVER () - 90 AS held_out
            FROM wh_fact WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
        )
        GROUP BY 1 HAVING last_sale IS NOT NULL
    """
    predictions_pdf = predict_repeat_purchase(spark, tables).toPandas()
    pdf = (
        run_duckdb_query(tables, history_query).df().merge(predictions_pdf, how="outer")
    )
    assert (pdf.came_back == pdf.bought_again).all()
    recency_auc = area_under_curve(pdf.last_sale, pdf.came_back)
    assert area_under_curve(pdf.probability, pdf.came_back) >= recency_auc - 0.01
    assert ((pdf.probability - pdf.came_back) ** 2).mean() < pdf.came_back.var(ddof=0)


def test_category_predictions_are_accurate_on_holdout(spark, tables):
    rows = predict_missing_category(spark, tables).collect()
    labelled_rows = [row for row in rows if row.known_category_id is not None]
    train_categories = {
        row.known_category_id for row in labelled_rows if not row.held_out
    }
    assert (
        len(rows)
        == run_duckdb_query(tables, "SELECT count(*) FROM wh_product").fetchone()[0]
    )
    assert {row.predicted_category_id for row in rows} <= train_categories
    is_correct = [
        row.predicted_category_id == row.known_category_id
        for row in labelled_rows
        if row.held_out
    ]
    assert np.mean(is_correct) >= 0.9


@pytest.mark.parametrize(
    "model, table, change, outcome",
    [
        (
            forecast_category_demand,
            "wh_fact",
            "if({last} < 28, 9, 1) * quantity AS quantity",
            "actual_units",
        ),
        (
            recommend_products,
            "wh_fact",
            "if({last} < 180, 1, product_id) AS product_id",
            "",
        ),
        (
            predict_repeat_purchase,
            "wh_fact",
            "if({last} < 90, 5, customer_id) AS customer_id",
            "bought_again",
        ),
        (
            predict_missing_category,
            "wh_product",
            "if(product_id % 5 = 0, 13, category_id) AS category_id",
            "known_category_id",
        ),
    ],
    ids=["forecast", "recommendations", "repeat purchase", "category"],
)
def test_holdout_rows_do_not_leak_into_predictions(
    spark, sample, tmp_path, model, table, change, outcome
):
    change = change.format(last="max(sale_date) OVER () - sale_date")
    modified_source = copy_tables_with_overrides(
        sample, tmp_path, **{table: f"SELECT * REPLACE ({change}) FROM {table}"}
    )
    expected = model(spark, sample).drop(outcome).collect()
    assert_same_rows(model(spark, modified_source).drop(outcome), expected)


def test_sales_factors_match_least_squares_fit(spark, tables):
    observations_query = """
        SELECT coalesce(pet_category, 'Unknown'),
            list([1, product_rating, product_reviews, product_price, units]::DOUBLE[])
        FROM wh_product
        JOIN (SELECT product_id, sum(quantity) AS units FROM wh_fact GROUP BY 1) USING (product_id)
        WHERE product_rating + product_reviews + product_price + units IS NOT NULL
        GROUP BY 1
    """
    expected = {}
    for category, rows in run_duckdb_query(tables, observations_query).fetchall():
        x, y = np.array(rows)[:, :4], np.array(rows)[:, 4]
        coefficients, residual, rank, _ = np.linalg.lstsq(x, y)
        fit = (
            [*coefficients, 1 - residual.sum() / (len(y) * y.var())]
            if rank == 4
            else [None] * 5
        )
        expected[category] = pytest.approx((len(rows), *fit), rel=1e-7)
    assert {
        row[0]: row[1:] for row in fit_sales_factors(spark, tables).collect()
    } == expected


def test_sales_factors_are_null_without_unique_solution(spark, tmp_path):
    features = [(1, 5, 2), (2, 3, 9), (3, 2**31 - 1, 4), (4, 1, 1), (5, 7, 7)]
    groups = {
        "Too few": [(*values, 3) for values in features[:3]],
        "Collinear": [
            (rating, reviews, rating * Decimal("0.3"), rating)
            for rating, reviews, _ in features
        ],
        "Constant": [(*values, 6) for values in features],
    }
    rows = list(
        enumerate((name, *values) for name in groups for values in groups[name])
    )
    columns = ["pet_category", "product_rating", "product_reviews", "product_price"]
    source = write_tables(
        tmp_path,
        wh_product=[{"product_id": i} | dict(zip(columns, row)) for i, row in rows],
        wh_fact=[
            {"sale_id": i, "product_id": i, "quantity": row[-1]} for i, row in rows
        ],
    )
    assert {row[0]: row[2:] for row in fit_sales_factors(spark, source).collect()} == {
        "Too few": (None,) * 5,
        "Collinear": (None,) * 5,
        "Constant": (6.0, 0.0, 0.0, 0.0, None),
    }


@pytest.mark.parametrize("model", MODELS)
def test_empty_input_returns_no_rows(spark, empty_tables, model):
    assert model(spark, empty_tables).collect() == []


@pytest.mark.parametrize("model", MODELS)
def test_edge_cases_return_finite_values(spark, awkward_tables, model):
    rows = model(spark, awkward_tables).collect()
    assert rows
    assert np.isfinite(
        [value for row in rows for value in row if isinstance(value, float)]
    ).all()


def test_models_handle_single_customer_and_product(spark, tmp_path):
    sale = {"customer_id": 1, "product_id": 1, "quantity": 2}
    sale_dates = [date(2022, 1, 1), date(2023, 1, 1)]
    source = write_tables(
        tmp_path,
        wh_fact=[
            sale | {"sale_id": i, "sale_date": day} for i, day in enumerate(sale_dates)
        ],
        wh_product=[{"product_id": 1, "category_id": 4}, {"product_id": 5}],
        wh_category=[{"category_id": 4}],
    )
    assert [row.segment for row in segment_customers(spark, source).collect()] == [0]
    assert (
        forecast_category_demand(spark, source).where("forecast_units >= 0").count()
        == 28
    )
    assert recommend_products(spark, source).isEmpty()
    assert 0 < predict_repeat_purchase(spark, source).first().probability < 1
    products = predict_missing_category(spark, source).collect()
    assert [row.predicted_category_id for row in products] == [4, 4]
