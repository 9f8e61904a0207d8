WITH clocked AS (
    SELECT *, max(event_time) OVER (
               ORDER BY received_at
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS clock
    FROM ({{complete_orders}})
)
SELECT delay_seconds,
       (SELECT count(*) FROM clocked) AS total_orders,
       count(amount) AS dropped_orders,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(25, 2)) AS dropped_revenue,
       count(DISTINCT window_start) AS affected_windows
FROM (SELECT unnest([0, 30, 120, 600, 3600, 86400]) AS delay_seconds)
LEFT JOIN clocked ON window_start + INTERVAL 30 SECOND <= clock - to_seconds(delay_seconds)
GROUP BY delay_seconds
