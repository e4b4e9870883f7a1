SELECT store_id, "year",
    (row_number() OVER (
        PARTITION BY store_id, "year" ORDER BY total_revenue DESC NULLS LAST, product_id
    ))::INT AS "rank",
    product_id, product_name, total_revenue, total_sold
FROM (
    SELECT store_id, year(sale_date)::INT AS "year", product_id,
        coalesce(product_name, 'Unknown') AS product_name,
        sum(total_price)::DECIMAL(20,2) AS total_revenue, sum(quantity)::BIGINT AS total_sold
    FROM wh_fact JOIN wh_store USING (store_id) JOIN wh_product USING (product_id)
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
)
QUALIFY "rank" <= 3
