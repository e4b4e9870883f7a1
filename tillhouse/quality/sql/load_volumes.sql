WITH days AS (
    SELECT loaded_at::DATE AS load_date, count(*) AS row_count
    FROM (SELECT loaded_at FROM raw_sales UNION ALL SELECT loaded_at FROM load_journal)
    GROUP BY 1
), calendar AS (
    SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE
        AS load_date
    FROM days
), compared AS (
    SELECT c.load_date, coalesce(days.row_count, 0) AS row_count,
        (
            SELECT list_median(list(row_count ORDER BY d.load_date DESC)[:4])
            FROM days d WHERE d.load_date < c.load_date AND (c.load_date - d.load_date) % 7 = 0
        ) AS usual_rows
    FROM calendar c LEFT JOIN days USING (load_date)
)
SELECT *,
    CASE WHEN row_count = 0 THEN 'missing'
         WHEN row_count * 1.5 < usual_rows THEN 'low'
         WHEN row_count > usual_rows * 1.5 THEN 'high'
         ELSE 'ok' END AS status
FROM compared
