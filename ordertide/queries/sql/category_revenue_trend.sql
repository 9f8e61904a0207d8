-- The textbook sums are taken in whole cents; regr_slope loses digits when revenues are large.
WITH daily AS ({{daily_revenue}}), dates AS (
    SELECT min(window_date) AS first_date,
           CAST(unnest(range(max(window_date) - min(window_date) + 1)) AS INTEGER) AS x
    FROM daily
), points AS (
    SELECT c.product_category, x, CAST(coalesce(revenue, 0) * 100 AS HUGEINT) AS y, revenue
    FROM (SELECT DISTINCT product_category FROM daily) c
    JOIN dates ON true
    LEFT JOIN daily
        ON daily.product_category = c.product_category AND window_date = first_date + x
), sums AS (
    SELECT product_category, CAST(count(revenue) AS INTEGER) AS active_days,
           avg(x) AS mean_x, sum(y) / count(*) / 100 AS mean_y,
           CAST(count(*) * sum(x * x) - sum(x) * sum(x) AS DOUBLE) AS xx,
           CAST(count(*) * sum(x * y) - sum(x) * sum(y) AS DOUBLE) AS xy,
           CAST(count(*) * sum(y * y) - sum(y) * sum(y) AS DOUBLE) AS yy
    FROM points
    GROUP BY product_category
)
SELECT product_category, active_days,
       xy / nullif(xx, 0) / 100 AS slope,
       mean_y - slope * mean_x AS intercept,
       xy * xy / nullif(xx * yy, 0) AS r_squared
FROM sums
