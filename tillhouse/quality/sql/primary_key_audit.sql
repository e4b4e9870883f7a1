WITH keys AS (
    SELECT 'raw_sales' AS table_name, [load_id::VARCHAR, id] AS parts FROM raw_sales
    UNION ALL
    SELECT 'wh_customer', [customer_id::VARCHAR, ''] FROM wh_customer
    UNION ALL
    SELECT 'wh_seller', [seller_id::VARCHAR, ''] FROM wh_seller
    UNION ALL
    SELECT 'wh_supplier', [supplier_id::VARCHAR, ''] FROM wh_supplier
    UNION ALL
    SELECT 'wh_location', [location_id::VARCHAR, ''] FROM wh_location
    UNION ALL
    SELECT 'wh_brand', [brand_id::VARCHAR, ''] FROM wh_brand
    UNION ALL
    SELECT 'wh_category', [category_id::VARCHAR, ''] FROM wh_category
    UNION ALL
    SELECT 'wh_date', ["date"::VARCHAR, ''] FROM wh_date
    UNION ALL
    SELECT 'wh_store', [store_id::VARCHAR, ''] FROM wh_store
    UNION ALL
    SELECT 'wh_product', [product_id::VARCHAR, ''] FROM wh_product
    UNION ALL
    SELECT 'wh_fact', [sale_id::VARCHAR, ''] FROM wh_fact
), counted AS (
    SELECT table_name, list_count(parts) = 2 AS complete, count(*) AS n
    FROM keys GROUP BY table_name, parts
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (NOT complete), 0)::BIGINT AS null_keys,
    count(*) FILTER (complete AND n > 1) AS repeated_keys,
    coalesce(sum(n - 1) FILTER (complete), 0)::BIGINT AS surplus_rows
FROM unnest([
    'raw_sales', 'wh_customer', 'wh_seller', 'wh_supplier', 'wh_location', 'wh_brand',
    'wh_category', 'wh_date', 'wh_store', 'wh_product', 'wh_fact'
]) AS audited (table_name)
LEFT JOIN counted USING (table_name)
GROUP BY table_name
