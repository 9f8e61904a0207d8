WITH conformed AS (
    SELECT load_id, window_start, product_category,
           TRY_CAST(round(revenue_per_window_per_category, 2) AS DECIMAL(18, 2)) AS revenue,
           TRY_CAST(round(avg_order_value_per_category, 2) AS DECIMAL(10, 2)) AS average,
           order_volume_per_continent, unique_products_ordered_per_window, loaded_at
    FROM metric_loads
    WHERE length(product_category) <= 400
), valid AS (
    SELECT *, count(*) OVER (PARTITION BY load_id, window_start, product_category) AS copies
    FROM conformed
    WHERE COLUMNS(* EXCLUDE (loaded_at)) IS NOT NULL
), incoming AS (
    SELECT * EXCLUDE (load_id, copies), 30
    FROM (SELECT * FROM valid QUALIFY max(copies) OVER (PARTITION BY load_id) = 1)
    QUALIFY load_id = max(load_id) OVER (PARTITION BY window_start, product_category)
)
SELECT * FROM ({{metrics_schema_migrate}}) ANTI JOIN incoming USING (window_start, product_category)
UNION ALL
SELECT * FROM incoming
