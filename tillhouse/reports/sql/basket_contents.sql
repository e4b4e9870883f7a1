SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, store_id, sale_date) AS basket, product_id
FROM wh_fact
WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND sale_date IS NOT NULL
    AND product_id IS NOT NULL
