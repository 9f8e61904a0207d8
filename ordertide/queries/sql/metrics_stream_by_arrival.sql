WITH counted AS (
    SELECT * REPLACE (time_bucket(INTERVAL 30 SECOND, received_at) AS window_start)
    FROM ({{complete_orders}})
)
SELECT *, CAST(NULL AS TIMESTAMP) AS loaded_at FROM ({{metric_rows}})
