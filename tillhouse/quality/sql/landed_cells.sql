SELECT landed_row, column_name, "text"
FROM (SELECT * EXCLUDE (load_id, loaded_at), raw_sales AS landed_row FROM raw_sales)
UNPIVOT INCLUDE NULLS ("text" FOR column_name IN (COLUMNS(* EXCLUDE (landed_row))))
