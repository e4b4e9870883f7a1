SELECT DISTINCT product_brand AS brand_name FROM raw_sales WHERE product_brand IS NOT NULL
