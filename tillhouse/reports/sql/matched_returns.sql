SELECT r.sale_id, r.customer_id, r.product_id, r.sale_date, r.quantity,
    max(line.sale_date) FILTER (line.quantity > 0) AS bought_on,
    (r.sale_date - bought_on)::INT AS days_kept,
    CASE WHEN r.customer_id IS NULL OR r.product_id IS NULL OR r.sale_date IS NULL
              THEN 'untraceable'
         WHEN bought_on IS NULL THEN 'no_purchase'
         WHEN sum(line.quantity) < 0 THEN 'exceeds_purchases'
         ELSE 'matched' END AS status
FROM (FROM wh_fact WHERE quantity < 0) r
LEFT JOIN wh_fact line
    ON line.customer_id = r.customer_id
    AND line.product_id = r.product_id
    AND line.sale_date <= r.sale_date
GROUP BY r.sale_id, r.customer_id, r.product_id, r.sale_date, r.quantity
