SELECT coalesce(country, 'Unknown') AS country, count(DISTINCT customer_id) AS customers,
    count(*) AS purchases_count, sum(total_price)::DECIMAL(20,2) AS total_spent,
    sum(total_price)::DOUBLE / count(total_price) AS avg_check
FROM wh_fact JOIN wh_customer USING (customer_id)
GROUP BY ALL
