-- uses: mart_quality
SELECT list_name, position::INT AS "rank", product_id, product_name, product_rating,
    product_reviews, total_sold
FROM (
    SELECT 'best' AS list_name,
        row_number() OVER (ORDER BY product_rating DESC, product_id) AS position, *
    FROM mart_quality WHERE product_rating IS NOT NULL
    UNION ALL
    SELECT 'worst', row_number() OVER (ORDER BY product_rating, product_id), *
    FROM mart_quality WHERE product_rating IS NOT NULL
    UNION ALL
    SELECT 'most_reviewed', row_number() OVER (ORDER BY product_reviews DESC, product_id), *
    FROM mart_quality WHERE product_reviews IS NOT NULL
)
WHERE position <= 10
