SELECT window_start, product_category, revenue,
       CAST(sum(revenue) OVER (series RANGE INTERVAL 299999999 MICROSECOND PRECEDING)
            AS DECIMAL(25, 2)) AS revenue_5_minutes,
       CAST(sum(revenue) OVER (PARTITION BY product_category, CAST(window_start AS DATE)
                               ORDER BY window_start) AS DECIMAL(25, 2)) AS revenue_day_to_date,
       CAST(revenue - coalesce(max(revenue) OVER (
                series RANGE BETWEEN INTERVAL 30 SECOND PRECEDING AND INTERVAL 30 SECOND PRECEDING
            ), 0) AS DECIMAL(16, 2)) AS revenue_change
FROM ({{stored_sales}})
WINDOW series AS (PARTITION BY product_category ORDER BY window_start)
