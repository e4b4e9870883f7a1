-- uses: typed_rows
SELECT store_name, store_location, sale_date, count(*) FILTER (NOT late) AS sales,
    (sum(total_price) FILTER (NOT late))::DECIMAL(20,2) AS revenue,
    count(*) FILTER (late) AS late_sales
FROM (SELECT *, loaded_at::DATE - sale_date > 7 AS late FROM typed_rows)
WHERE store_name IS NOT NULL AND sale_date IS NOT NULL
GROUP BY ALL
