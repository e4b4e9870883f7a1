-- uses: delivered_records
WITH cells AS (
    SELECT file_id, len(fields) AS field_count, unnest(fields) AS text,
        unnest((SELECT list(column_name)[:50] FROM (DESCRIBE raw_sales))) AS name
    FROM delivered_records WHERE NOT is_header
), sized AS (
    SELECT *, CASE
        WHEN name = 'product_description' THEN length(text)
        WHEN regexp_matches(name, '^sale_|_(age|price|quantity|weight|rating|reviews|date)$')
            THEN 50
        ELSE 255 END AS width
    FROM cells
), measured AS (
    SELECT file_id,
        count(*) FILTER (field_count <> 50 OR length(rtrim(text, ' ')) > width) > 0 AS refused,
        count(*) // 50 AS records,
        count(*) FILTER (text IS NULL) AS null_fields,
        count(*) FILTER (text = '') AS empty_fields,
        sum(least(coalesce(length(text), 0), width))::BIGINT AS text_length
    FROM sized GROUP BY file_id
)
SELECT file_id,
    CASE refused WHEN true THEN 'refused' WHEN false THEN 'loaded' ELSE 'empty' END AS status,
    if(NOT refused, records, 0) AS records,
    if(NOT refused, null_fields, 0) AS null_fields,
    if(NOT refused, empty_fields, 0) AS empty_fields,
    if(NOT refused, text_length, 0) AS text_length
FROM csv_files LEFT JOIN measured USING (file_id)
