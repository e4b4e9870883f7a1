-- uses: typed_rows
SELECT DISTINCT
    product_name, product_price, product_weight, product_color, product_size, product_material,
    product_description, product_rating, product_reviews, product_release_date,
    product_expiry_date, pet_category, product_brand AS brand_name,
    product_category AS category_name
FROM typed_rows
WHERE product_name IS NOT NULL
