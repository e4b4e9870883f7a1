SELECT seller_email AS email, seller_first_name AS first_name, seller_last_name AS last_name,
    seller_country AS country, seller_postal_code AS postal_code
FROM raw_sales
QUALIFY row_number() OVER (
    PARTITION BY seller_email
    ORDER BY loaded_at DESC, seller_first_name DESC NULLS LAST, seller_last_name DESC NULLS LAST,
        seller_country DESC NULLS LAST, seller_postal_code DESC NULLS LAST
) = 1
