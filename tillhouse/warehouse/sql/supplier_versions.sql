SELECT DISTINCT
    supplier_name AS name, supplier_contact AS contact_person, supplier_email AS email,
    supplier_phone AS phone, supplier_address AS address, supplier_city AS city,
    supplier_country AS country
FROM raw_sales
