WITH RECURSIVE hours AS (
    SELECT product_category, date_trunc('hour', window_start) AS hour_start,
           CAST(sum(revenue_per_window_per_category) AS DECIMAL(25, 2)) AS revenue,
           row_number() OVER (PARTITION BY product_category ORDER BY hour_start) AS step
    FROM stored_metrics
    GROUP BY product_category, hour_start
), smoothed AS (
    SELECT *, CAST(revenue AS DOUBLE) AS smoothed_revenue FROM hours WHERE step = 1
    UNION ALL
    SELECT h.*, 0.1 * CAST(h.revenue AS DOUBLE)
                + pow(0.9, date_diff('hour', s.hour_start, h.hour_start)) * s.smoothed_revenue
    FROM smoothed s
    JOIN hours h ON h.product_category = s.product_category AND h.step = s.step + 1
)
SELECT * EXCLUDE (step) FROM smoothed
