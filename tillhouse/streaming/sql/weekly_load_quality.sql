-- uses: typed_rows
SELECT loaded_at::DATE - days_back AS window_start, count(*) AS row_count,
    count(*) - count(sale_date) AS no_date, count(*) - count(sale_quantity) AS no_quantity,
    count(*) - count(product_price) AS no_price,
    count(*) FILTER (sale_date IS NULL OR sale_quantity IS NULL OR product_price IS NULL)
        / count(*) AS unusable_share
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS days_back FROM typed_rows)
GROUP BY window_start
