WITH verdicts AS (
    SELECT total_price,
        product_id IN (SELECT product_id FROM wh_product) AS mart_product,
        product_id IN (SELECT product_id FROM wh_product) AS mart_quality,
        customer_id IN (SELECT customer_id FROM wh_customer) AS mart_customer,
        sale_date IN (SELECT "date" FROM wh_date) AS mart_date,
        store_id IN (SELECT store_id FROM wh_store) AS mart_store,
        supplier_id IN (SELECT supplier_id FROM wh_supplier)
            AND product_id IN (SELECT product_id FROM wh_product) AS mart_supplier
    FROM wh_fact
), lines AS (
    SELECT mart, coalesce(counted, false) AS counted, total_price
    FROM verdicts UNPIVOT INCLUDE NULLS (counted FOR mart IN (COLUMNS('mart_.*')))
)
SELECT mart, count(*) FILTER (counted) AS counted_sales,
    count(*) FILTER (NOT counted) AS dropped_sales,
    coalesce(sum(total_price) FILTER (counted), 0)::DECIMAL(20,2) AS counted_revenue,
    coalesce(sum(total_price) FILTER (NOT counted), 0)::DECIMAL(20,2) AS dropped_revenue
FROM unnest([
    'mart_product', 'mart_quality', 'mart_customer', 'mart_date', 'mart_store', 'mart_supplier'
]) AS marts (mart)
LEFT JOIN lines USING (mart)
GROUP BY mart
