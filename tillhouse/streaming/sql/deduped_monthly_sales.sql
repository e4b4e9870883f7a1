-- uses: typed_rows
SELECT year(sale_date)::INT AS "year", month(sale_date)::INT AS "month", count(*) AS sales,
    sum(total_price)::DECIMAL(20,2) AS total_revenue,
    sum(total_price)::DOUBLE / count(total_price) AS avg_order_size,
    sum(sale_quantity)::BIGINT AS total_items_sold
FROM (
    SELECT DISTINCT struct_update(landed, load_id := 0, loaded_at := 0), sale_date, sale_quantity,
        total_price
    FROM typed_rows
    WHERE sale_date IS NOT NULL
)
GROUP BY ALL
