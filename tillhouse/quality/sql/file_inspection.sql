-- uses: delivered_records
WITH counted AS (
    SELECT file_id, csv_text,
        count(*) FILTER (NOT is_header) AS records,
        count(*) FILTER (NOT is_header AND len(fields) <> 50) AS bad_records,
        any_value(fields) FILTER (is_header) AS header
    FROM csv_files LEFT JOIN delivered_records USING (file_id)
    GROUP BY ALL
)
SELECT file_id,
    CASE WHEN records = 0 THEN 'empty' WHEN bad_records > 0 THEN 'refused' ELSE 'ok' END AS status,
    records, bad_records,
    header IS NOT DISTINCT FROM (SELECT list(column_name)[:50] FROM (DESCRIBE raw_sales))
        AS header_ok,
    nullif(min(file_id) OVER (PARTITION BY csv_text), file_id) AS copy_of
FROM counted
