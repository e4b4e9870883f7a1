-- uses: typed_rows
SELECT DISTINCT sale_date AS "date",
    month(sale_date)::INT AS "month", year(sale_date)::INT AS "year"
FROM typed_rows
WHERE sale_date IS NOT NULL
