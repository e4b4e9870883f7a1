-- uses: mart_date
SELECT m.year, m.month, m.total_revenue,
    last_month.total_revenue AS previous_month_revenue,
    last_year.total_revenue AS previous_year_revenue,
    m.total_revenue::DOUBLE / nullif(last_year.total_revenue, 0)::DOUBLE AS year_ratio,
    (sum(m.total_revenue) OVER (PARTITION BY m.year ORDER BY m.month))::DECIMAL(20,2)
        AS year_to_date,
    (sum(m.total_revenue) OVER (PARTITION BY m.year))::DECIMAL(20,2) AS year_revenue
FROM mart_date m
LEFT JOIN mart_date last_month
    ON last_month.year * 12 + last_month.month = m.year * 12 + m.month - 1
LEFT JOIN mart_date last_year ON last_year.year = m.year - 1 AND last_year.month = m.month
