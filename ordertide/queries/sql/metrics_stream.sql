WITH counted AS ({{complete_orders}})
SELECT *, CAST(NULL AS TIMESTAMP) AS loaded_at FROM ({{metric_rows}})
