-- uses: unique_key_clashes, dangling_ids
SELECT if(member = 'category', 'dim_product_category', 'dim_' || member) AS table_name,
    repair, row_key, merged_into
FROM (
    SELECT replace(table_name, 'wh_', ''), 'merged', row_id::VARCHAR, first_id
    FROM unique_key_clashes
    WHERE row_id <> first_id
    UNION ALL
    SELECT replace(column_name, '_id', ''), 'added', missing_id::VARCHAR, NULL
    FROM dangling_ids
    UNION ALL
    SELECT DISTINCT 'date', 'added', sale_date::VARCHAR, NULL
    FROM wh_fact ANTI JOIN wh_date ON sale_date = "date"
    WHERE sale_date IS NOT NULL
) AS needed (member, repair, row_key, merged_into)
