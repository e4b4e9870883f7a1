-- uses: mart_supplier
SELECT (row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, supplier_id))::INT AS "rank",
    supplier_id, name, country, total_revenue, avg_product_price
FROM mart_supplier
QUALIFY "rank" <= 10
