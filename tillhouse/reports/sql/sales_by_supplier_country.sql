SELECT coalesce(country, 'Unknown') AS country, count(DISTINCT supplier_id) AS suppliers,
    sum(total_price)::DECIMAL(20,2) AS total_revenue, sum(quantity)::BIGINT AS total_items_sold,
    sum(product_price)::DOUBLE / count(product_price) AS avg_product_price
FROM wh_fact JOIN wh_supplier USING (supplier_id) JOIN wh_product USING (product_id)
GROUP BY ALL
