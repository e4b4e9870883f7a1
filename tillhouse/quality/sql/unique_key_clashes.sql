SELECT table_name, row_id, min(row_id) OVER clash AS first_id, count(*) OVER clash AS group_size
FROM (
    SELECT 'wh_location' AS table_name, location_id AS row_id,
        [store_city, store_state, store_country] AS parts
    FROM wh_location
    UNION ALL
    SELECT 'wh_brand' AS table_name, brand_id AS row_id,
        [brand_name] AS parts
    FROM wh_brand
    UNION ALL
    SELECT 'wh_category' AS table_name, category_id AS row_id,
        [category_name] AS parts
    FROM wh_category
    UNION ALL
    SELECT 'wh_store' AS table_name, store_id AS row_id,
        [store_name, store_address] AS parts
    FROM wh_store
    UNION ALL
    SELECT 'wh_product' AS table_name, product_id AS row_id,
        [product_name, product_price::VARCHAR, product_color, product_size] AS parts
    FROM wh_product
)
WHERE list_count(parts) = len(parts)
WINDOW clash AS (PARTITION BY table_name, parts)
QUALIFY group_size > 1
