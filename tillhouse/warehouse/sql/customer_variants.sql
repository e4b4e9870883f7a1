-- uses: typed_rows
SELECT DISTINCT
    customer_first_name AS first_name, customer_last_name AS last_name, customer_age AS age,
    customer_email AS email, customer_country AS country, customer_postal_code AS postal_code,
    customer_pet_type AS pet_type, customer_pet_name AS pet_name, customer_pet_breed AS pet_breed
FROM typed_rows
