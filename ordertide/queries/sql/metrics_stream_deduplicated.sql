WITH counted AS (SELECT DISTINCT * EXCLUDE (received_at) FROM ({{complete_orders}}))
SELECT *, CAST(NULL AS TIMESTAMP) AS loaded_at FROM ({{metric_rows}})
