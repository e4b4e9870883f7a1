WITH sales AS (
    SELECT *, coalesce(sale_date < DATE '2022-01-01', false) AS old FROM wh_fact
), members AS (
    SELECT 'wh_customer' AS table_name, customer_id AS id FROM wh_customer
    UNION ALL SELECT 'wh_seller', seller_id FROM wh_seller
    UNION ALL SELECT 'wh_product', product_id FROM wh_product
    UNION ALL SELECT 'wh_store', store_id FROM wh_store
    UNION ALL SELECT 'wh_supplier', supplier_id FROM wh_supplier
    UNION ALL SELECT 'wh_date', date - DATE '1970-01-01' FROM wh_date
    UNION ALL SELECT 'wh_location', location_id FROM wh_location
    UNION ALL SELECT 'wh_brand', brand_id FROM wh_brand
    UNION ALL SELECT 'wh_category', category_id FROM wh_category
), direct AS (
    SELECT table_name, id, bool_or(old) AS archived, bool_or(NOT old) AS in_use
    FROM (
        SELECT old,
            unnest(['wh_customer', 'wh_seller', 'wh_product', 'wh_store', 'wh_supplier', 'wh_date'])
                AS table_name,
            unnest([customer_id, seller_id, product_id, store_id, supplier_id,
                sale_date - DATE '1970-01-01']) AS id
        FROM sales
    )
    GROUP BY ALL
), onward AS (
    SELECT outer_table, outer_id, bool_or(archived), bool_or(coalesce(in_use, true))
    FROM (
        SELECT 'wh_store', store_id, 'wh_location', location_id FROM wh_store
        UNION ALL SELECT 'wh_product', product_id, 'wh_brand', brand_id FROM wh_product
        UNION ALL SELECT 'wh_product', product_id, 'wh_category', category_id FROM wh_product
    ) AS links (table_name, id, outer_table, outer_id)
    LEFT JOIN direct USING (table_name, id)
    GROUP BY ALL
), judged AS (
    FROM members LEFT JOIN (FROM direct UNION ALL FROM onward) USING (table_name, id)
), placed (star, table_name, id, total_price) AS (
    SELECT if(old, 'archive', 'active'), 'wh_fact', sale_id, total_price FROM sales
    UNION ALL SELECT 'archive', table_name, id, NULL FROM judged WHERE archived
    UNION ALL SELECT 'active', table_name, id, NULL FROM judged WHERE in_use OR archived IS NOT TRUE
)
SELECT star, table_name, count(id) AS row_count,
    (sum(id) FILTER (table_name <> 'wh_date'))::DECIMAL(38,0) AS id_sum,
    sum(total_price)::DECIMAL(20,2) AS total_revenue
FROM (
    FROM (SELECT unnest(['archive', 'active']) AS star), (
        SELECT unnest([
            'wh_fact', 'wh_customer', 'wh_seller', 'wh_product', 'wh_store', 'wh_supplier',
            'wh_date', 'wh_location', 'wh_brand', 'wh_category'
        ]) AS table_name
    )
)
LEFT JOIN placed USING (star, table_name)
GROUP BY ALL
