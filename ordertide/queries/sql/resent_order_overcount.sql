SELECT window_start, product_category, count(*) AS order_volume,
       CAST(sum(amount) AS DECIMAL(25, 2)) AS revenue,
       count(*) FILTER (is_resend) AS resent_orders,
       CAST(sum(amount) FILTER (is_resend) AS DECIMAL(25, 2)) AS resent_revenue
FROM (
    SELECT *, row_number() OVER (
               PARTITION BY order_id ORDER BY received_at, event_time, amount, product_category
           ) > 1 AS is_resend
    FROM ({{complete_orders}})
)
GROUP BY window_start, product_category
HAVING resent_orders > 0
