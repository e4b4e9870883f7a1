SELECT * EXCLUDE (load_id, loaded_at),
    first(load_id ORDER BY loaded_at, load_id) AS first_load_id, count(*) AS copies
FROM raw_sales
GROUP BY ALL
