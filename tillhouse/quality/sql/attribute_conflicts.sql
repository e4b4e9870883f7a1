-- uses: clean_raw_sales
WITH attributes AS (
    SELECT dimension, unnest(names) AS attribute
    FROM (VALUES
        ('seller', [
            'seller_first_name', 'seller_last_name', 'seller_country', 'seller_postal_code'
        ]),
        ('supplier', [
            'supplier_contact', 'supplier_email', 'supplier_phone', 'supplier_address',
            'supplier_city', 'supplier_country'
        ]),
        ('store', [
            'store_phone', 'store_email', 'store_city', 'store_state', 'store_country'
        ]),
        ('product', [
            'product_weight', 'product_material', 'product_description', 'product_rating',
            'product_reviews', 'product_release_date', 'product_expiry_date', 'pet_category',
            'product_brand', 'product_category'
        ])
    ) AS listed (dimension, names)
), mentions AS (
    SELECT 'seller' AS dimension, to_json(r) AS cells,
        json_array(seller_email) AS member
    FROM clean_raw_sales r
    UNION ALL
    SELECT 'supplier' AS dimension, to_json(r) AS cells,
        json_array(supplier_name) AS member
    FROM clean_raw_sales r
    UNION ALL
    SELECT 'store' AS dimension, to_json(r) AS cells,
        json_array(store_name, store_location) AS member
    FROM clean_raw_sales r WHERE store_name IS NOT NULL
    UNION ALL
    SELECT 'product' AS dimension, to_json(r) AS cells,
        json_array(product_name, product_price, product_color, product_size) AS member
    FROM clean_raw_sales r WHERE product_name IS NOT NULL
), members AS (
    SELECT dimension, attribute, count(*) AS n, count(DISTINCT [cells ->> attribute]) AS versions
    FROM attributes JOIN mentions USING (dimension)
    GROUP BY dimension, attribute, member
)
SELECT dimension, attribute, count(n) AS total_keys,
    count(*) FILTER (versions > 1) AS conflicting_keys,
    coalesce(sum(n) FILTER (versions > 1), 0)::BIGINT AS affected_rows
FROM attributes LEFT JOIN members USING (dimension, attribute)
GROUP BY ALL
