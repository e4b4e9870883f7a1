-- uses: mart_product, mart_quality, mart_customer, mart_date, mart_store, mart_supplier
SELECT
    'mart_product' AS mart, product_id AS entity_id, total_revenue AS revenue,
    total_sold AS amount, NULL::DOUBLE AS average
FROM mart_product
UNION ALL
SELECT 'mart_quality', product_id, total_revenue, total_sold, NULL FROM mart_quality
UNION ALL
SELECT 'mart_customer', customer_id, total_spent, purchases_count, avg_check FROM mart_customer
UNION ALL
SELECT 'mart_date', "year" * 100 + "month", total_revenue, total_items_sold, avg_order_size
FROM mart_date
UNION ALL
SELECT 'mart_store', store_id, total_revenue, total_items_sold, avg_check FROM mart_store
UNION ALL
SELECT 'mart_supplier', supplier_id, total_revenue, total_items_sold, avg_product_price
FROM mart_supplier
