SELECT sale_id, product_id, store_id, sale_date,
    if(sale_date < product_release_date, 'before_release', 'after_expiry') AS reason,
    if(
        reason = 'before_release', product_release_date - sale_date, sale_date - product_expiry_date
    )::INT AS days_outside
FROM wh_fact JOIN wh_product USING (product_id)
WHERE sale_date < product_release_date OR sale_date > product_expiry_date
