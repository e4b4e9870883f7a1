-- uses: typed_rows
SELECT column_name, bad_value, count(*) AS row_count
FROM (
    SELECT
        if(customer_age IS NULL, landed.customer_age, NULL) AS customer_age,
        if(sale_date IS NULL, landed.sale_date, NULL) AS sale_date,
        if(product_price IS NULL, landed.product_price, NULL) AS product_price,
        if(product_weight IS NULL, landed.product_weight, NULL) AS product_weight,
        if(product_rating IS NULL, landed.product_rating, NULL) AS product_rating,
        if(product_reviews IS NULL, landed.product_reviews, NULL) AS product_reviews,
        if(product_release_date IS NULL, landed.product_release_date, NULL) AS product_release_date,
        if(product_expiry_date IS NULL, landed.product_expiry_date, NULL) AS product_expiry_date,
        if(sale_quantity IS NULL, landed.sale_quantity, NULL) AS sale_quantity
    FROM typed_rows
)
UNPIVOT (bad_value FOR column_name IN (COLUMNS(*)))
GROUP BY ALL
