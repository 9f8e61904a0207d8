SELECT row_id, load_id, len(failed_columns) = 0 AS is_valid, failed_columns
FROM (
    SELECT row_id, load_id, list_filter([
        if(window_start IS NOT NULL, NULL, 'window_start'),
        if(length(product_category) <= 400, NULL, 'product_category'),
        if(abs(revenue_per_window_per_category) < 9999999999999.995,
           NULL, 'revenue_per_window_per_category'),
        if(abs(avg_order_value_per_category) < 99999999.995, NULL, 'avg_order_value_per_category'),
        if(order_volume_per_continent BETWEEN -2147483648 AND 2147483647,
           NULL, 'order_volume_per_continent'),
        if(unique_products_ordered_per_window IS NOT NULL,
           NULL, 'unique_products_ordered_per_window')
    ], lambda name: name IS NOT NULL) AS failed_columns
    FROM metric_loads
)
