SELECT window_start, product_category,
       CAST(revenue_per_window_per_category AS DECIMAL(18, 2)) AS revenue_per_window_per_category,
       avg_order_value_per_category,
       CAST(order_volume_per_continent AS BIGINT) AS order_volume,
       unique_products_ordered_per_window, loaded_at, 30 AS window_seconds
FROM stored_metrics
