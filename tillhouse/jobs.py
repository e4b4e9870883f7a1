"""Job registry, keyed by name. Each job takes `(spark, source, ...)` and returns a DataFrame."""

from __future__ import annotations

from tillhouse.models import (
    categories,
    demand,
    recommendations,
    repeat,
    sales_factors,
    segments,
)
from tillhouse.plans import (
    archive,
    cleaning,
    comparison,
    database,
    landing,
    marts,
    merge,
    rebuild,
    refresh,
    repair,
    star,
    upkeep,
)
from tillhouse.quality import constraints, files, landed, loads, sales
from tillhouse.reports import (
    baskets,
    customers,
    estimates,
    leaders,
    returns,
    rollups,
    trends,
)
from tillhouse.streaming import loading, totals

_LANDING_JOBS = (
    landing.load_csv_landing,
    database.land_csv_into_database,
    cleaning.clean_raw_sales,
    cleaning.quarantine_raw_sales,
    cleaning.drop_resent_rows,
)
_STAR_JOBS = (
    star.build_star_schema,
    star.build_dim_customer,
    star.build_dim_seller,
    star.build_dim_supplier,
    star.build_dim_location,
    star.build_dim_store,
    star.build_dim_brand,
    star.build_dim_product_category,
    star.build_dim_product,
    star.build_dim_date,
    star.build_fact_sales,
    star.build_fact_sales_exact,
    database.load_star_into_database,
    database.build_star_in_database,
)
_MART_JOBS = (
    marts.build_sales_marts,
    marts.mart_product,
    marts.mart_customer,
    marts.mart_date,
    marts.mart_store,
    marts.mart_supplier,
    marts.mart_quality,
    marts.mart_seller,
    marts.mart_brand_category,
    marts.mart_visit,
    marts.mart_returns,
    marts.flatten_star,
    database.publish_marts_to_database,
)
_MAINTENANCE_JOBS = (
    rebuild.rebuild_warehouse_from_files,
    merge.merge_raw_into_warehouse,
    refresh.refresh_mart_date,
    repair.repair_star,
    upkeep.upsert_dim_product,
    upkeep.customer_address_history,
    upkeep.renumber_sale_ids,
    archive.archive_old_sales,
    comparison.diff_rebuilt_dimensions,
)
_AUDIT_JOBS = (
    files.check_csv_files,
    loads.check_load_volumes,
    landed.profile_raw_columns,
    landed.check_bad_values,
    landed.check_text_widths,
    landed.check_source_totals,
    landed.check_customer_fanout,
    landed.check_attribute_conflicts,
    landed.check_spelling_variants,
    constraints.check_primary_keys,
    constraints.check_unique_keys,
    constraints.check_foreign_keys,
    sales.check_double_bookings,
    sales.mart_reconciliation,
    sales.sales_outside_shelf_life,
    sales.unusual_sales,
)
_REPORT_JOBS = (
    leaders.top_products,
    leaders.top_customers,
    leaders.top_stores,
    leaders.top_suppliers,
    leaders.best_worst_rated,
    leaders.top_products_per_store,
    leaders.product_revenue_ranking,
    rollups.revenue_by_pet_category,
    rollups.customers_by_country,
    rollups.sales_by_city_country,
    rollups.sales_by_supplier_country,
    rollups.sales_cube,
    rollups.rating_sales_correlation,
    trends.sales_trend,
    trends.store_moving_revenue,
    customers.customer_rfm,
    customers.cohort_retention,
    customers.resolve_customer_identities,
    baskets.basket_pairs,
    baskets.frequent_product_sets,
    returns.match_returns,
    estimates.approx_distinct_buyers,
    estimates.approx_check_quantiles,
    estimates.approx_hot_keys,
)
_STREAMING_JOBS = (
    loading.stream_csv_landing,
    loading.stream_star_load,
    loading.stream_upsert_sellers,
    totals.stream_mart_customer,
    totals.stream_store_daily_sales,
    totals.stream_deduped_monthly_sales,
    totals.stream_load_quality,
)
_MODEL_JOBS = (
    segments.segment_customers,
    demand.forecast_category_demand,
    recommendations.recommend_products,
    repeat.predict_repeat_purchase,
    categories.predict_missing_category,
    sales_factors.fit_sales_factors,
)

JOBS = {
    job.__name__: job
    for group in (
        _LANDING_JOBS,
        _STAR_JOBS,
        _MART_JOBS,
        _MAINTENANCE_JOBS,
        _AUDIT_JOBS,
        _REPORT_JOBS,
        _STREAMING_JOBS,
        _MODEL_JOBS,
    )
    for job in group
}
