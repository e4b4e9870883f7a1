WITH RECURSIVE marks AS (
    SELECT customer_id,
        nullif(lower(trim(COLUMNS(['email', 'first_name', 'last_name', 'postal_code']), ' ')), '')
    FROM wh_customer
), links AS (
    SELECT a.customer_id AS here, b.customer_id AS there FROM marks a JOIN marks b USING (email)
    UNION
    SELECT a.customer_id, b.customer_id
    FROM marks a JOIN marks b USING (first_name, last_name, postal_code)
), reached AS (
    SELECT customer_id, customer_id AS here FROM wh_customer
    UNION
    SELECT customer_id, there FROM reached JOIN links USING (here)
)
SELECT customer_id, person_id, count(*) OVER person AS person_rows,
    coalesce(sum(spent) OVER person, 0)::DECIMAL(20,2) AS person_spent
FROM (SELECT customer_id, min(here) AS person_id FROM reached GROUP BY ALL)
LEFT JOIN (SELECT customer_id, sum(total_price) AS spent FROM wh_fact GROUP BY ALL)
    USING (customer_id)
WINDOW person AS (PARTITION BY person_id)
