SELECT
    seller_id, coalesce(first_name, 'Unknown') AS first_name,
    coalesce(last_name, 'Unknown') AS last_name, coalesce(country, 'Unknown') AS country,
    sum(total_price)::DECIMAL(20,2) AS total_revenue,
    sum(total_price)::DOUBLE / count(total_price) AS avg_check,
    sum(quantity)::BIGINT AS total_items_sold, count(DISTINCT customer_id) AS customers
FROM wh_fact JOIN wh_seller USING (seller_id)
GROUP BY ALL
