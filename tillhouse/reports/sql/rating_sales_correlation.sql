-- uses: mart_product
SELECT pet_category, count(*) AS products,
    CASE WHEN count(DISTINCT product_rating) FILTER (total_sold IS NOT NULL) > 1
              AND count(DISTINCT total_sold) FILTER (product_rating IS NOT NULL) > 1
         THEN corr(product_rating, total_sold) END AS rating_corr,
    CASE WHEN count(DISTINCT product_reviews) FILTER (total_sold IS NOT NULL) > 1
              AND count(DISTINCT total_sold) FILTER (product_reviews IS NOT NULL) > 1
         THEN corr(product_reviews, total_sold) END AS reviews_corr
FROM mart_product
GROUP BY ROLLUP (pet_category)
