-- uses: delivered_records
SELECT file_id, fields
FROM delivered_records
WHERE NOT is_header
QUALIFY bool_and(len(fields) = 50) OVER (PARTITION BY file_id)
