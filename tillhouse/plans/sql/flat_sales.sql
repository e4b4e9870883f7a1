SELECT
    sale_id, sale_date, "year", "month", quantity, total_price,
    c.email AS customer_email, c.country AS customer_country, e.email AS seller_email,
    product_name, product_price, pet_category, brand_name, category_name,
    store_name, store_city, store_country, u.name AS supplier_name, u.country AS supplier_country
FROM wh_fact
LEFT JOIN wh_date ON sale_date = "date"
LEFT JOIN wh_customer c USING (customer_id)
LEFT JOIN wh_seller e USING (seller_id)
LEFT JOIN wh_product USING (product_id)
LEFT JOIN wh_brand USING (brand_id)
LEFT JOIN wh_category USING (category_id)
LEFT JOIN wh_store USING (store_id)
LEFT JOIN wh_location USING (location_id)
LEFT JOIN wh_supplier u USING (supplier_id)
