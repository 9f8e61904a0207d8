SELECT date_trunc('hour', window_start) AS hour_start, product_category,
       CAST(sum(revenue) AS DECIMAL(25, 2)) AS revenue,
       CAST(sum(order_volume) AS BIGINT) AS order_volume,
       CAST(count(*) AS INTEGER) AS active_windows,
       first(window_start ORDER BY order_volume DESC, window_start) AS peak_window_start,
       max(order_volume) AS peak_volume
FROM ({{window_sales}})
GROUP BY hour_start, product_category
