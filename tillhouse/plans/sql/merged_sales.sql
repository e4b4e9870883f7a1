-- uses: typed_rows
SELECT load_id, id, sale_date, sale_quantity AS quantity, total_price,
    (
        SELECT min(customer_id) FROM wh_customer d
        WHERE d.first_name IS NOT DISTINCT FROM r.customer_first_name
            AND d.last_name IS NOT DISTINCT FROM r.customer_last_name
            AND d.age IS NOT DISTINCT FROM r.customer_age
            AND d.email IS NOT DISTINCT FROM r.customer_email
            AND d.country IS NOT DISTINCT FROM r.customer_country
            AND d.postal_code IS NOT DISTINCT FROM r.customer_postal_code
            AND d.pet_type IS NOT DISTINCT FROM r.customer_pet_type
            AND d.pet_name IS NOT DISTINCT FROM r.customer_pet_name
            AND d.pet_breed IS NOT DISTINCT FROM r.customer_pet_breed
    ) AS stored_customer_id,
    (
        SELECT min(seller_id) FROM wh_seller d
        WHERE d.email IS NOT DISTINCT FROM r.seller_email
    ) AS stored_seller_id,
    (
        SELECT min(product_id) FROM wh_product d
        WHERE d.product_name = r.product_name
            AND d.product_price IS NOT DISTINCT FROM r.product_price
            AND d.product_color IS NOT DISTINCT FROM r.product_color
            AND d.product_size IS NOT DISTINCT FROM r.product_size
    ) AS stored_product_id,
    (
        SELECT min(store_id) FROM wh_store d
        WHERE d.store_name = r.store_name
            AND d.store_address IS NOT DISTINCT FROM r.store_location
    ) AS stored_store_id,
    (
        SELECT min(supplier_id) FROM wh_supplier d
        WHERE d.name IS NOT DISTINCT FROM r.supplier_name
    ) AS stored_supplier_id
FROM typed_rows r
