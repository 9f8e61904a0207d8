-- Each key's row from the last accepted load.
SELECT * EXCLUDE (load_id)
FROM ({{accepted_rows}})
QUALIFY load_id = max(load_id) OVER (PARTITION BY window_start, product_category)
