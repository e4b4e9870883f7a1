-- uses: basket_contents
WITH RECURSIVE subsets AS (
    SELECT basket, [product_id] AS products FROM basket_contents
    UNION ALL
    SELECT basket, list_append(products, product_id)
    FROM subsets JOIN basket_contents USING (basket)
    WHERE product_id > products[-1] AND len(products) < 5
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size,
    count(*) AS baskets
FROM subsets
WHERE len(products) >= 3
GROUP BY products
HAVING count(*) >= 3
