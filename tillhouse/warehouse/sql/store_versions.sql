-- uses: locations
SELECT DISTINCT store_name, store_location AS store_address, store_phone, store_email, l.*
FROM raw_sales r
LEFT JOIN locations l
    ON l.store_city = r.store_city AND l.store_state = r.store_state
    AND l.store_country = r.store_country
WHERE store_name IS NOT NULL
