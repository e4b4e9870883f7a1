WITH star_columns AS (
    SELECT 'wh_customer' AS table_name, column_name, column_type FROM (DESCRIBE wh_customer)
    UNION ALL
    SELECT 'wh_seller' AS table_name, column_name, column_type FROM (DESCRIBE wh_seller)
    UNION ALL
    SELECT 'wh_supplier' AS table_name, column_name, column_type FROM (DESCRIBE wh_supplier)
    UNION ALL
    SELECT 'wh_location' AS table_name, column_name, column_type FROM (DESCRIBE wh_location)
    UNION ALL
    SELECT 'wh_brand' AS table_name, column_name, column_type FROM (DESCRIBE wh_brand)
    UNION ALL
    SELECT 'wh_category' AS table_name, column_name, column_type FROM (DESCRIBE wh_category)
    UNION ALL
    SELECT 'wh_date' AS table_name, column_name, column_type FROM (DESCRIBE wh_date)
    UNION ALL
    SELECT 'wh_store' AS table_name, column_name, column_type FROM (DESCRIBE wh_store)
    UNION ALL
    SELECT 'wh_product' AS table_name, column_name, column_type FROM (DESCRIBE wh_product)
    UNION ALL
    SELECT 'wh_fact' AS table_name, column_name, column_type FROM (DESCRIBE wh_fact)
), star_rows AS (
    SELECT 'wh_customer' AS table_name, to_json(wh_customer) AS cells FROM wh_customer
    UNION ALL
    SELECT 'wh_seller' AS table_name, to_json(wh_seller) AS cells FROM wh_seller
    UNION ALL
    SELECT 'wh_supplier' AS table_name, to_json(wh_supplier) AS cells FROM wh_supplier
    UNION ALL
    SELECT 'wh_location' AS table_name, to_json(wh_location) AS cells FROM wh_location
    UNION ALL
    SELECT 'wh_brand' AS table_name, to_json(wh_brand) AS cells FROM wh_brand
    UNION ALL
    SELECT 'wh_category' AS table_name, to_json(wh_category) AS cells FROM wh_category
    UNION ALL
    SELECT 'wh_date' AS table_name, to_json(wh_date) AS cells FROM wh_date
    UNION ALL
    SELECT 'wh_store' AS table_name, to_json(wh_store) AS cells FROM wh_store
    UNION ALL
    SELECT 'wh_product' AS table_name, to_json(wh_product) AS cells FROM wh_product
    UNION ALL
    SELECT 'wh_fact' AS table_name, to_json(wh_fact) AS cells FROM wh_fact
)
SELECT table_name, column_name, count(cells) AS row_count,
    count(cells) - count(cells ->> column_name) AS null_count,
    CASE WHEN any_value(column_type) = 'VARCHAR'
         THEN coalesce(sum(length(cells ->> column_name)), 0)::BIGINT END AS text_length
FROM star_columns LEFT JOIN star_rows USING (table_name)
GROUP BY table_name, column_name
