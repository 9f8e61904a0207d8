WITH daily AS ({{daily_revenue}}), paired AS (
    SELECT window_date, product_category,
           CAST(coalesce(daily.revenue, 0) AS DECIMAL(25, 2)) AS revenue,
           CAST(coalesce(earlier.revenue, 0) AS DECIMAL(25, 2)) AS revenue_week_before
    FROM daily
    FULL JOIN (SELECT * REPLACE (window_date + 7 AS window_date) FROM daily) earlier
        USING (window_date, product_category)
)
SELECT *, CAST(revenue - revenue_week_before AS DOUBLE)
          / CAST(nullif(abs(revenue_week_before), 0) AS DOUBLE) AS growth
FROM paired
WHERE window_date BETWEEN (SELECT min(window_date) + 7 FROM daily)
                      AND (SELECT max(window_date) FROM daily)
