SELECT row_id, window_start, product_category,
       TRY_CAST(round(revenue_per_window_per_category, 2) AS DECIMAL(15, 2))
           AS revenue_per_window_per_category,
       TRY_CAST(round(avg_order_value_per_category, 2) AS DECIMAL(10, 2))
           AS avg_order_value_per_category,
       TRY_CAST(order_volume_per_continent AS INTEGER) AS order_volume_per_continent,
       unique_products_ordered_per_window, loaded_at
FROM metric_loads
WHERE row_id IN (SELECT row_id FROM ({{metrics_validate}}) WHERE is_valid)
