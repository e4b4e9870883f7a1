SELECT store_country, store_city, count(DISTINCT store_id) AS stores,
    sum(total_price)::DECIMAL(20,2) AS total_revenue, sum(quantity)::BIGINT AS total_items_sold
FROM (
    SELECT coalesce(store_country, 'Unknown') AS store_country,
        coalesce(store_city, 'Unknown') AS store_city, store_id, total_price, quantity
    FROM wh_fact JOIN wh_store USING (store_id) LEFT JOIN wh_location USING (location_id)
)
GROUP BY store_country, ROLLUP (store_city)
