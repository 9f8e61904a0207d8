SELECT k.lookup_id,
       s.window_start AS matched_window_start,
       s.revenue_per_window_per_category AS revenue,
       s.avg_order_value_per_category AS avg_order_value,
       s.order_volume_per_continent AS order_volume
FROM key_lookups k
ASOF LEFT JOIN stored_metrics s
    ON k.product_category = s.product_category AND k.window_start >= s.window_start
