SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT customer_id,
        ((SELECT max(sale_date) FROM wh_fact) - max(sale_date))::INT AS recency_days,
        count(DISTINCT sale_date) AS frequency,
        coalesce(sum(total_price), 0)::DECIMAL(20,2) AS total_spent
    FROM wh_fact
    WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY customer_id
)
