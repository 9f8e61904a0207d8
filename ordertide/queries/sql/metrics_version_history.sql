WITH sent AS (
    SELECT window_start, product_category, load_id,
           revenue_per_window_per_category AS revenue, order_volume_per_continent AS order_volume,
           (revenue_per_window_per_category, avg_order_value_per_category,
            order_volume_per_continent, unique_products_ordered_per_window) AS content
    FROM metric_loads
    WHERE window_start IS NOT NULL AND product_category IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY window_start, product_category, load_id)
), changes AS (
    SELECT *
    FROM sent
    QUALIFY content IS DISTINCT FROM
            lag(content) OVER (PARTITION BY window_start, product_category ORDER BY load_id)
)
SELECT window_start, product_category,
       CAST(row_number() OVER in_order AS INTEGER) AS version_number,
       load_id AS from_load_id,
       lead(load_id) OVER in_order AS to_load_id,
       revenue, order_volume,
       CAST(revenue - lag(revenue) OVER in_order AS DECIMAL(21, 4)) AS revenue_change
FROM changes
WINDOW in_order AS (PARTITION BY window_start, product_category ORDER BY load_id)
