-- uses: accepted_records
SELECT
    file_id, fields[1] AS id, fields[2] AS customer_first_name, fields[3] AS customer_last_name,
    fields[4] AS customer_age, fields[5] AS customer_email, fields[6] AS customer_country,
    fields[7] AS customer_postal_code, fields[8] AS customer_pet_type,
    fields[9] AS customer_pet_name, fields[10] AS customer_pet_breed,
    fields[11] AS seller_first_name, fields[12] AS seller_last_name, fields[13] AS seller_email,
    fields[14] AS seller_country, fields[15] AS seller_postal_code, fields[16] AS product_name,
    fields[17] AS product_category, fields[18] AS product_price, fields[19] AS product_quantity,
    fields[20] AS sale_date, fields[21] AS sale_customer_id, fields[22] AS sale_seller_id,
    fields[23] AS sale_product_id, fields[24] AS sale_quantity, fields[25] AS sale_total_price,
    fields[26] AS store_name, fields[27] AS store_location, fields[28] AS store_city,
    fields[29] AS store_state, fields[30] AS store_country, fields[31] AS store_phone,
    fields[32] AS store_email, fields[33] AS pet_category, fields[34] AS product_weight,
    fields[35] AS product_color, fields[36] AS product_size, fields[37] AS product_brand,
    fields[38] AS product_material, fields[39] AS product_description,
    fields[40] AS product_rating, fields[41] AS product_reviews,
    fields[42] AS product_release_date, fields[43] AS product_expiry_date,
    fields[44] AS supplier_name, fields[45] AS supplier_contact, fields[46] AS supplier_email,
    fields[47] AS supplier_phone, fields[48] AS supplier_address, fields[49] AS supplier_city,
    fields[50] AS supplier_country
FROM accepted_records
