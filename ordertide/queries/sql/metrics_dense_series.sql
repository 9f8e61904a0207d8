WITH on_grid AS (
    SELECT * FROM ({{stored_sales}}) WHERE epoch_us(window_start) % 30000000 = 0
), grid AS (
    SELECT product_category,
           unnest(range(TIMESTAMP '2024-03-01 17:00:00', TIMESTAMP '2024-03-01 19:00:00',
                        INTERVAL 30 SECOND)) AS window_start
    FROM (
        SELECT DISTINCT product_category
        FROM on_grid
        WHERE window_start >= TIMESTAMP '2024-03-01 17:00:00'
          AND window_start < TIMESTAMP '2024-03-01 19:00:00'
    )
)
SELECT g.window_start, g.product_category,
       if(s.window_start = g.window_start, s.revenue, 0) AS revenue,
       if(s.window_start = g.window_start, s.order_volume, 0) AS order_volume,
       s.window_start IS DISTINCT FROM g.window_start AS is_filled,
       s.avg_order_value AS last_avg_order_value
FROM grid g
ASOF LEFT JOIN on_grid s
    ON g.product_category = s.product_category AND g.window_start >= s.window_start
