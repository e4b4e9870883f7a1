SELECT table_name, column_name, missing_id, count(*) AS row_count
FROM (
    SELECT 'wh_store', 'location_id', location_id
    FROM wh_store ANTI JOIN wh_location USING (location_id)
    UNION ALL
    SELECT 'wh_product', 'brand_id', brand_id
    FROM wh_product ANTI JOIN wh_brand USING (brand_id)
    UNION ALL
    SELECT 'wh_product', 'category_id', category_id
    FROM wh_product ANTI JOIN wh_category USING (category_id)
    UNION ALL
    SELECT 'wh_fact', 'customer_id', customer_id
    FROM wh_fact ANTI JOIN wh_customer USING (customer_id)
    UNION ALL
    SELECT 'wh_fact', 'seller_id', seller_id
    FROM wh_fact ANTI JOIN wh_seller USING (seller_id)
    UNION ALL
    SELECT 'wh_fact', 'product_id', product_id
    FROM wh_fact ANTI JOIN wh_product USING (product_id)
    UNION ALL
    SELECT 'wh_fact', 'store_id', store_id
    FROM wh_fact ANTI JOIN wh_store USING (store_id)
    UNION ALL
    SELECT 'wh_fact', 'supplier_id', supplier_id
    FROM wh_fact ANTI JOIN wh_supplier USING (supplier_id)
) AS unmatched (table_name, column_name, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
