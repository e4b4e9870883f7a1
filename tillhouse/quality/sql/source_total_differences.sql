-- uses: typed_rows
SELECT load_id, id, source_total, total_price,
    (source_total - total_price)::DECIMAL(20,2) AS difference
FROM typed_rows
WHERE source_total <> total_price
