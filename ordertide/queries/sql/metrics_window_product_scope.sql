SELECT m.* REPLACE (w.products AS unique_products_ordered_per_window)
FROM ({{metrics_in_30_seconds}}) m
JOIN ({{unique_products_per_window}}) w USING (window_start)
