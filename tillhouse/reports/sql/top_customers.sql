-- uses: mart_customer
SELECT (row_number() OVER (ORDER BY total_spent DESC NULLS LAST, customer_id))::INT AS "rank",
    customer_id, first_name, last_name, country, total_spent, avg_check, purchases_count
FROM mart_customer
QUALIFY "rank" <= 10
