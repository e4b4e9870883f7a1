-- uses: typed_rows
SELECT * EXCLUDE (loaded_at, landed, source_total) FROM typed_rows
