SELECT window_start, continent, CAST(count(*) AS INTEGER) AS order_volume
FROM ({{log_orders}})
GROUP BY window_start, continent
