WITH sales AS (
    SELECT sale_id, category_id, total_price,
        row_number() OVER (PARTITION BY category_id ORDER BY total_price) AS position,
        count(*) OVER (PARTITION BY category_id) AS n
    FROM wh_fact JOIN wh_product USING (product_id)
    WHERE total_price IS NOT NULL
)
SELECT sale_id, category_id, total_price,
    max(total_price) FILTER (position = ceil(n / 4)) OVER category AS q1,
    max(total_price) FILTER (position = ceil(3 * n / 4)) OVER category AS q3
FROM sales
WINDOW category AS (PARTITION BY category_id)
QUALIFY total_price > q3 + 3 * (q3 - q1) OR total_price < q1 - 3 * (q3 - q1)
