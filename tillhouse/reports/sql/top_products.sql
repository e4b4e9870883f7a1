-- uses: mart_product
SELECT (row_number() OVER (ORDER BY total_sold DESC NULLS LAST, product_id))::INT AS "rank",
    product_id, product_name, pet_category, total_sold, total_revenue
FROM mart_product
QUALIFY "rank" <= 10
