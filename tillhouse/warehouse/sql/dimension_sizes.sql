-- uses: typed_rows, customer_variants, locations, brands, categories, sale_days
SELECT 'dim_customer' AS table_name, count(*) AS row_count FROM customer_variants
UNION ALL SELECT 'dim_seller', count(DISTINCT [seller_email]) FROM raw_sales
UNION ALL SELECT 'dim_supplier', count(DISTINCT [supplier_name]) FROM raw_sales
UNION ALL SELECT 'dim_location', count(*) FROM locations
UNION ALL SELECT 'dim_brand', count(*) FROM brands
UNION ALL SELECT 'dim_product_category', count(*) FROM categories
UNION ALL SELECT 'dim_date', count(*) FROM sale_days
UNION ALL
SELECT 'dim_store', count(DISTINCT (store_name, store_location))
FROM raw_sales WHERE store_name IS NOT NULL
UNION ALL
SELECT 'dim_product', count(DISTINCT (product_name, product_price, product_color, product_size))
FROM typed_rows WHERE product_name IS NOT NULL
