-- uses: mart_store
SELECT (row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, store_id))::INT AS "rank",
    store_id, store_name, store_city, store_country, total_revenue, avg_check
FROM mart_store
QUALIFY "rank" <= 10
