WITH records AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position
    FROM (
        SELECT file_id, regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\r\n])+') AS lines
        FROM csv_files
    )
)
SELECT file_id, position = 1 AS is_header,
    [
        CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"')
             ELSE nullif(field, '') END
        FOR field IN regexp_extract_all(
            ',' || if(position = 1, regexp_replace(line, '^\x{FEFF}', ''), line),
            ',((?:"[^"]*"|[^",])*)', 1)
    ] AS fields
FROM records
