-- uses: typed_rows, landed_cells, declared_widths, bad_values
WITH faults AS (
    SELECT landed_row, column_name
    FROM landed_cells JOIN declared_widths USING (column_name)
    WHERE length(regexp_replace("text", ' +$', '')) > width
    UNION
    SELECT landed_row, column_name
    FROM landed_cells JOIN bad_values USING (column_name)
    WHERE "text" = bad_value
    UNION
    SELECT landed, 'total_price'
    FROM typed_rows
    WHERE sale_quantity IS NOT NULL AND product_price IS NOT NULL AND total_price IS NULL
), verdicts AS (
    SELECT landed_row, count(*)::INT AS faults,
        string_agg(column_name, ',' ORDER BY column_name) AS bad_columns
    FROM faults
    GROUP BY landed_row
)
SELECT load_id, id, faults, bad_columns
FROM raw_sales JOIN verdicts ON landed_row IS NOT DISTINCT FROM raw_sales
