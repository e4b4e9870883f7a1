SELECT sale_id, sale_date, row_number() OVER (ORDER BY sale_date NULLS LAST, sale_id) AS serial_id
FROM wh_fact
