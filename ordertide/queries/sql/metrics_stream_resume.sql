SELECT 'stopped' AS stage, *
FROM (
    WITH counted AS (
        SELECT * FROM ({{log_orders}}) WHERE record_time < TIMESTAMP '2024-03-07 18:00:45'
    )
    SELECT *, CAST(NULL AS TIMESTAMP) AS loaded_at FROM ({{metric_rows}})
)
UNION ALL
SELECT 'resumed', * FROM ({{order_log_to_metrics_batch}})
