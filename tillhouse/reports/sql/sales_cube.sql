SELECT grouping("year") = 0 AS by_year, grouping(store_country) = 0 AS by_country,
    grouping(pet_category) = 0 AS by_pet, "year", store_country, pet_category, count(*) AS sales,
    sum(total_price)::DECIMAL(20,2) AS total_revenue, sum(quantity)::BIGINT AS total_items_sold
FROM (
    SELECT year(sale_date)::INT AS "year", coalesce(store_country, 'Unknown') AS store_country,
        coalesce(pet_category, 'Unknown') AS pet_category, total_price, quantity
    FROM wh_fact
    LEFT JOIN wh_store USING (store_id)
    LEFT JOIN wh_location USING (location_id)
    LEFT JOIN wh_product USING (product_id)
)
GROUP BY CUBE ("year", store_country, pet_category)
HAVING count(*) > 0
