WITH products AS (
    SELECT product_id, coalesce(sum(total_price), 0)::DECIMAL(20,2) AS total_revenue
    FROM wh_fact JOIN wh_product USING (product_id)
    GROUP BY product_id
), ranked AS (
    SELECT *, row_number() OVER by_revenue AS "rank",
        (sum(total_revenue) OVER by_revenue)::DECIMAL(20,2) AS running_revenue,
        sum(total_revenue) OVER () AS overall
    FROM products
    WINDOW by_revenue AS (ORDER BY total_revenue DESC, product_id)
)
SELECT * EXCLUDE (overall),
    CASE WHEN 100 * (running_revenue - total_revenue) < 80 * overall THEN 'A'
         WHEN 100 * (running_revenue - total_revenue) < 95 * overall THEN 'B'
         ELSE 'C' END AS abc_class
FROM ranked
