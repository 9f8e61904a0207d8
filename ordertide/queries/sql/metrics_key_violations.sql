SELECT load_id, window_start, product_category, count(*) AS row_count,
       count(DISTINCT (revenue_per_window_per_category, avg_order_value_per_category,
                       order_volume_per_continent, unique_products_ordered_per_window)) > 1
           AS values_differ
FROM metric_loads
WHERE window_start IS NOT NULL AND product_category IS NOT NULL
GROUP BY load_id, window_start, product_category
HAVING row_count > 1
