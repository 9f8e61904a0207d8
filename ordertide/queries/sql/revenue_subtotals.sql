WITH totals AS (
    SELECT CAST(event_time AS DATE) AS order_date, product_category, continent,
           CAST(sum(amount) AS DECIMAL(25, 2)) AS revenue, count(*) AS order_volume,
           count(DISTINCT product) AS product_count
    FROM ({{complete_orders}})
    GROUP BY CUBE (order_date, product_category, continent)
    HAVING order_volume > 0
)
SELECT * EXCLUDE (product_count), CAST({{average}} AS DECIMAL(12, 2)) AS avg_order_value,
       product_count
FROM totals
