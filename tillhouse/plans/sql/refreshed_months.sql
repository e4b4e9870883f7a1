-- uses: typed_rows
SELECT "year", "month", sum(total_price)::DECIMAL(20,2) AS total_revenue,
    sum(total_price)::DOUBLE / count(total_price) AS avg_order_size,
    sum(quantity)::BIGINT AS total_items_sold, bool_or(is_landed) AS refreshed
FROM (
    SELECT "year", "month", total_price, quantity, false AS is_landed
    FROM wh_fact JOIN wh_date ON sale_date = "date"
    UNION ALL
    SELECT year(sale_date)::INT, month(sale_date)::INT, total_price, sale_quantity, true
    FROM typed_rows WHERE sale_date IS NOT NULL
)
GROUP BY ALL
