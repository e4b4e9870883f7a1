-- uses: basket_contents
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holders FROM basket_contents
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
    baskets / a.holders AS confidence,
    confidence / (b.holders / (SELECT max(basket) FROM basket_contents)) AS lift
FROM held a JOIN held b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holders, b.holders
HAVING count(*) >= 3
