WITH counted AS ({{complete_orders}})
SELECT *, TIMESTAMP '2024-03-12' AS loaded_at FROM ({{metric_rows}})
