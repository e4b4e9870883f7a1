SELECT sale_id AS first_sale_id, * EXCLUDE (sale_id), count(*) OVER alike AS bookings,
    (total_price * (bookings - 1))::DECIMAL(20,2) AS surplus_revenue
FROM wh_fact
WINDOW alike AS (
    PARTITION BY sale_date, quantity, total_price,
        customer_id, seller_id, product_id, store_id, supplier_id
)
QUALIFY bookings > 1 AND sale_id = min(sale_id) OVER alike
