SELECT unnest(names) AS column_name, width
FROM (VALUES
    (20, [
        'customer_postal_code', 'customer_pet_type', 'seller_postal_code', 'supplier_phone',
        'store_phone', 'product_size'
    ]),
    (30, [
        'product_color', 'pet_category'
    ]),
    (50, [
        'customer_first_name', 'customer_last_name', 'customer_country', 'customer_pet_name',
        'customer_pet_breed', 'seller_first_name', 'seller_last_name', 'seller_country',
        'supplier_country', 'store_state', 'store_country', 'product_category', 'product_material'
    ]),
    (100, [
        'customer_email', 'seller_email', 'supplier_name', 'supplier_contact', 'supplier_email',
        'supplier_city', 'store_city', 'product_brand', 'store_name', 'store_email',
        'product_name'
    ]),
    (255, [
        'supplier_address', 'store_location'
    ])
) AS widths (width, names)
