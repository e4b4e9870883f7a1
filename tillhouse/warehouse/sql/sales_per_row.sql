-- uses: typed_rows
SELECT
    sale_date, sale_quantity AS quantity, total_price,
    customer_email, customer_age, customer_postal_code, customer_pet_name,
    seller_email, product_name,
    if(product_name IS NULL, NULL, product_price) AS product_price,
    if(product_name IS NULL, NULL, product_color) AS product_color,
    if(product_name IS NULL, NULL, product_size) AS product_size,
    store_name, if(store_name IS NULL, NULL, store_location) AS store_address, supplier_name
FROM typed_rows
