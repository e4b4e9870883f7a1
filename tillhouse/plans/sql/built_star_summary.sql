-- uses: dimension_sizes, variant_rows
SELECT *, 0::BIGINT AS dangling_refs, NULL::DECIMAL(20,2) AS total_revenue FROM dimension_sizes
UNION ALL
SELECT 'fact_sales', count(*), 0, sum(total_price)::DECIMAL(20,2) FROM variant_rows
