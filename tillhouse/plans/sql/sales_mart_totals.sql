-- uses: sales_mart_rows
SELECT mart, count(entity_id) AS row_count, sum(revenue)::DECIMAL(20,2) AS revenue
FROM (
    VALUES ('mart_product'), ('mart_quality'), ('mart_customer'), ('mart_date'), ('mart_store'),
        ('mart_supplier')
) AS marts (mart)
LEFT JOIN sales_mart_rows USING (mart)
GROUP BY mart
