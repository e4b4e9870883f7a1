SELECT
    coalesce(brand_name, 'Unknown') AS brand_name,
    coalesce(category_name, 'Unknown') AS category_name, count(DISTINCT product_id) AS products,
    sum(total_price)::DECIMAL(20,2) AS total_revenue, sum(quantity)::BIGINT AS total_sold
FROM wh_fact
JOIN wh_product USING (product_id)
LEFT JOIN wh_brand USING (brand_id)
LEFT JOIN wh_category USING (category_id)
GROUP BY ALL
