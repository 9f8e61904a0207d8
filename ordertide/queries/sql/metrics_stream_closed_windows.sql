WITH counted AS (
    SELECT *
    FROM ({{complete_orders}})
    WHERE received_at < window_start + INTERVAL 60 SECOND
      AND window_start + INTERVAL 60 SECOND <= (SELECT max(received_at) FROM order_events)
)
SELECT *, CAST(NULL AS TIMESTAMP) AS loaded_at FROM ({{metric_rows}})
