-- The stored revenue per date and category.
SELECT CAST(window_start AS DATE) AS window_date, product_category,
       sum(revenue_per_window_per_category) AS revenue
FROM stored_metrics
GROUP BY ALL
