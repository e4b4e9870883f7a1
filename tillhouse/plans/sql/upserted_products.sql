-- uses: typed_rows
WITH newest AS (
    SELECT * FROM typed_rows
    WHERE product_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_name, product_price, product_color, product_size
        ORDER BY loaded_at DESC, product_reviews DESC NULLS LAST, product_rating DESC NULLS LAST
    ) = 1
)
SELECT p.product_id AS stored_id,
    coalesce(p.product_name, n.product_name) AS product_name,
    coalesce(p.product_price, n.product_price) AS product_price,
    coalesce(p.product_color, n.product_color) AS product_color,
    coalesce(p.product_size, n.product_size) AS product_size,
    if(n.product_name IS NULL, p.product_rating, n.product_rating) AS product_rating,
    if(n.product_name IS NULL, p.product_reviews, n.product_reviews) AS product_reviews,
    CASE WHEN p.product_id IS NULL THEN 'inserted'
         WHEN n.product_name IS NULL THEN 'unchanged'
         WHEN p.product_rating IS DISTINCT FROM n.product_rating
              OR p.product_reviews IS DISTINCT FROM n.product_reviews THEN 'updated'
         ELSE 'unchanged' END AS outcome
FROM wh_product p
FULL JOIN newest n
    ON p.product_name = n.product_name
    AND p.product_price IS NOT DISTINCT FROM n.product_price
    AND p.product_color IS NOT DISTINCT FROM n.product_color
    AND p.product_size IS NOT DISTINCT FROM n.product_size
