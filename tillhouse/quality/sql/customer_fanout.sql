-- uses: typed_rows
SELECT customer_first_name AS first_name, customer_last_name AS last_name,
    customer_email AS email, customer_age AS age,
    count(DISTINCT (
        customer_country, customer_postal_code, customer_pet_type, customer_pet_name,
        customer_pet_breed
    )) AS variants,
    count(*) AS raw_rows, raw_rows * (variants - 1) AS extra_rows,
    (sum(total_price) * (variants - 1))::DECIMAL(20,2) AS extra_revenue
FROM typed_rows
GROUP BY 1, 2, 3, 4
HAVING variants > 1
