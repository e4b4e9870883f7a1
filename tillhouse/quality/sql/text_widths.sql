-- uses: declared_widths, landed_cells
SELECT column_name, width,
    count(*) FILTER (length(regexp_replace("text", ' +$', '')) > width) AS too_long,
    max(length(regexp_replace("text", ' +$', '')))::INT AS longest
FROM declared_widths LEFT JOIN landed_cells USING (column_name)
GROUP BY ALL
