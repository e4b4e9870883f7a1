SELECT DISTINCT product_category AS category_name FROM raw_sales WHERE product_category IS NOT NULL
