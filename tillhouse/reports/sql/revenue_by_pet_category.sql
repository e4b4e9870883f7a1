SELECT *, total_revenue::DOUBLE / nullif(sum(total_revenue) OVER (), 0)::DOUBLE AS revenue_share
FROM (
    SELECT coalesce(pet_category, 'Unknown') AS pet_category,
        count(DISTINCT product_id) AS products,
        sum(total_price)::DECIMAL(20,2) AS total_revenue, sum(quantity)::BIGINT AS total_sold
    FROM wh_fact JOIN wh_product USING (product_id)
    GROUP BY ALL
)
