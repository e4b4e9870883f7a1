SELECT DISTINCT store_city, store_state, store_country FROM raw_sales WHERE store_city IS NOT NULL
