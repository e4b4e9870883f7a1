-- uses: typed_rows
WITH days AS (
    SELECT customer_email AS email, sale_date, [customer_country, customer_postal_code] AS address
    FROM typed_rows
    WHERE customer_email <> '' AND sale_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_email, sale_date
        ORDER BY customer_country DESC NULLS LAST, customer_postal_code DESC NULLS LAST
    ) = 1
), moves AS (
    SELECT * FROM days
    QUALIFY address IS DISTINCT FROM lag(address) OVER (PARTITION BY email ORDER BY sale_date)
)
SELECT email, (row_number() OVER in_time)::INT AS version, address[1] AS country,
    address[2] AS postal_code, sale_date AS valid_from, lead(sale_date) OVER in_time AS valid_to
FROM moves
WINDOW in_time AS (PARTITION BY email ORDER BY sale_date)
