SELECT store_id, coalesce(store_name, 'Unknown') AS store_name,
    count(DISTINCT (customer_id, sale_date)) AS visits,
    sum(total_price)::DECIMAL(20,2) AS total_revenue,
    total_revenue::DOUBLE
        / count(DISTINCT (customer_id, sale_date)) FILTER (total_price IS NOT NULL)
        AS avg_visit_total,
    count(*) / visits AS avg_visit_lines
FROM wh_fact JOIN wh_store USING (store_id)
WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
GROUP BY 1, 2
