SELECT * FROM stored_metrics
UNION ALL
SELECT * EXCLUDE (load_id)
FROM ({{accepted_rows}}) ANTI JOIN stored_metrics USING (window_start, product_category)
QUALIFY load_id = min(load_id) OVER (PARTITION BY window_start, product_category)
