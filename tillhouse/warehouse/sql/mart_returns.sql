SELECT product_id, coalesce(product_name, 'Unknown') AS product_name, product_rating,
    coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_sold,
    coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS units_returned,
    coalesce(-sum(total_price) FILTER (quantity < 0), 0)::DECIMAL(20,2) AS refunded,
    units_returned / nullif(units_sold, 0) AS return_rate
FROM wh_fact JOIN wh_product USING (product_id)
GROUP BY 1, 2, 3
