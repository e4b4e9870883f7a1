-- Decimals pass through a wide type: a narrow one would refuse 250e-2 before reading its exponent.
WITH spelled AS (
    SELECT *, raw_sales AS landed,
        '^[ \t-\r]*([+-]?\d+)[ \t-\r]*$' AS whole,
        '^[ \t-\r]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[ \t-\r]*$' AS number
    FROM raw_sales
), typed AS (
    SELECT * EXCLUDE (whole, number) REPLACE (
        TRY_CAST(regexp_extract(customer_age, whole, 1) AS INTEGER) AS customer_age,
        CASE WHEN regexp_full_match(sale_date, '\d\d?/\d\d?/\d{4}')
                  AND NOT ends_with(sale_date, '0000')
             THEN try_strptime(sale_date, '%m/%d/%Y')::DATE END AS sale_date,
        TRY_CAST(TRY_CAST(regexp_extract(product_price, number, 1) AS DECIMAL(38,19))::VARCHAR
            AS DECIMAL(10,2)) AS product_price,
        TRY_CAST(TRY_CAST(regexp_extract(product_weight, number, 1) AS DECIMAL(38,19))::VARCHAR
            AS DECIMAL(10,2)) AS product_weight,
        TRY_CAST(TRY_CAST(regexp_extract(product_rating, number, 1) AS DECIMAL(38,19))::VARCHAR
            AS DECIMAL(3,2)) AS product_rating,
        TRY_CAST(regexp_extract(product_reviews, whole, 1) AS INTEGER) AS product_reviews,
        CASE WHEN regexp_full_match(product_release_date, '\d\d?/\d\d?/\d{4}')
                  AND NOT ends_with(product_release_date, '0000')
             THEN try_strptime(product_release_date, '%m/%d/%Y')::DATE END AS product_release_date,
        CASE WHEN regexp_full_match(product_expiry_date, '\d\d?/\d\d?/\d{4}')
                  AND NOT ends_with(product_expiry_date, '0000')
             THEN try_strptime(product_expiry_date, '%m/%d/%Y')::DATE END AS product_expiry_date,
        TRY_CAST(regexp_extract(sale_quantity, whole, 1) AS INTEGER) AS sale_quantity
    ),
        TRY_CAST(regexp_extract(landed.product_price, number, 1) AS DECIMAL(28,19)) AS full_price,
        TRY_CAST(TRY_CAST(regexp_extract(sale_total_price, number, 1) AS DECIMAL(38,19))::VARCHAR
            AS DECIMAL(10,2)) AS source_total
    FROM spelled
)
SELECT * EXCLUDE (full_price),
    CASE WHEN product_price IS NOT NULL AND abs(full_price * sale_quantity) < 99999999.995
         THEN round(full_price * sale_quantity, 2)::DECIMAL(10,2) END AS total_price
FROM typed
