WITH totals AS (
    SELECT date_trunc('minute', event_time) - to_minutes(back) AS window_start,
           window_start + INTERVAL 5 MINUTE AS window_end, product_category,
           CAST(sum(amount) AS DECIMAL(25, 2)) AS revenue, count(*) AS order_volume
    FROM (SELECT * EXCLUDE (window_start), unnest(range(5)) AS back FROM ({{complete_orders}}))
    GROUP BY window_start, product_category
)
SELECT *, CAST({{average}} AS DECIMAL(12, 2)) AS avg_order_value FROM totals
