-- uses: landed_deliveries as raw_sales, variant_rows
SELECT 'mart_customer' AS mart, count(DISTINCT variant) AS row_count,
    sum(total_price)::DECIMAL(20,2) AS revenue
FROM variant_rows
UNION ALL
SELECT unnest(['mart_product', 'mart_quality']),
    count(DISTINCT (product_name, product_price, product_color, product_size)),
    sum(total_price)::DECIMAL(20,2)
FROM variant_rows WHERE product_name IS NOT NULL
UNION ALL
SELECT 'mart_supplier', count(DISTINCT [supplier_name]), sum(total_price)::DECIMAL(20,2)
FROM variant_rows WHERE product_name IS NOT NULL
UNION ALL
SELECT 'mart_store', count(DISTINCT (store_name, store_location)), sum(total_price)::DECIMAL(20,2)
FROM variant_rows WHERE store_name IS NOT NULL
UNION ALL
SELECT 'mart_date', count(DISTINCT date_trunc('month', sale_date)), sum(total_price)::DECIMAL(20,2)
FROM variant_rows WHERE sale_date IS NOT NULL
