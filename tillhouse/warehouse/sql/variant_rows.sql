-- uses: typed_rows, customer_variants
SELECT typed_rows.*, variant
FROM typed_rows
JOIN customer_variants variant
    ON first_name IS NOT DISTINCT FROM customer_first_name
    AND last_name IS NOT DISTINCT FROM customer_last_name
    AND email IS NOT DISTINCT FROM customer_email
    AND age IS NOT DISTINCT FROM customer_age
