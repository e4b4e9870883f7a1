-- uses: typed_rows
WITH named (dimension, label, identity) AS (
    SELECT 'customer', customer_email, [
        customer_first_name, customer_last_name, customer_age::VARCHAR, customer_email,
        customer_country, customer_postal_code, customer_pet_type, customer_pet_name,
        customer_pet_breed
    ] FROM typed_rows
    UNION ALL SELECT 'seller', seller_email, [seller_email] FROM typed_rows
    UNION ALL SELECT 'supplier', supplier_name, [supplier_name] FROM typed_rows
    UNION ALL
    SELECT 'store', store_name, [store_name, store_location]
    FROM typed_rows WHERE store_name IS NOT NULL
    UNION ALL
    SELECT 'product', product_name,
        [product_name, product_price::VARCHAR, product_color, product_size]
    FROM typed_rows WHERE product_name IS NOT NULL
), rebuilt AS (
    SELECT dimension, label, to_json(identity) AS identity, count(*) AS landed_rows
    FROM named GROUP BY ALL
), stored (dimension, label, stored_id, identity) AS (
    SELECT 'customer', email, customer_id, to_json([
        first_name, last_name, age::VARCHAR, email, country, postal_code, pet_type, pet_name,
        pet_breed
    ]) FROM wh_customer
    UNION ALL SELECT 'seller', email, seller_id, to_json([email]) FROM wh_seller
    UNION ALL SELECT 'supplier', name, supplier_id, to_json([name]) FROM wh_supplier
    UNION ALL
    SELECT 'store', store_name, store_id, to_json([store_name, store_address]) FROM wh_store
    UNION ALL
    SELECT 'product', product_name, product_id,
        to_json([product_name, product_price::VARCHAR, product_color, product_size])
    FROM wh_product
), sold AS (
    SELECT *, count(*) AS stored_sales
    FROM (
        SELECT unnest(['customer', 'seller', 'supplier', 'store', 'product']) AS dimension,
            unnest([customer_id, seller_id, supplier_id, store_id, product_id]) AS stored_id
        FROM wh_fact
    )
    GROUP BY ALL
)
SELECT dimension,
    CASE WHEN stored_id IS NULL THEN 'added' WHEN landed_rows IS NULL THEN 'dropped'
         ELSE 'kept' END AS outcome,
    coalesce(stored.label, rebuilt.label) AS label, stored_id,
    coalesce(stored_sales, 0) AS stored_sales, coalesce(landed_rows, 0) AS landed_rows
FROM stored
LEFT JOIN sold USING (dimension, stored_id)
FULL JOIN rebuilt USING (dimension, identity)
