SELECT store_id, sale_date, revenue,
    (sum(revenue) OVER (in_time RANGE INTERVAL 6 DAY PRECEDING))::DECIMAL(20,2) AS revenue_7d,
    (sum(revenue) OVER (in_time RANGE INTERVAL 27 DAY PRECEDING))::DECIMAL(20,2) AS revenue_28d
FROM (
    SELECT store_id, sale_date, coalesce(sum(total_price), 0)::DECIMAL(20,2) AS revenue
    FROM wh_fact JOIN wh_store USING (store_id)
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
)
WINDOW in_time AS (PARTITION BY store_id ORDER BY sale_date)
