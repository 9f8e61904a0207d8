WITH counted AS (
    SELECT *
    FROM ({{log_orders}})
    WHERE event_time >= TIMESTAMP '2024-03-02 18:00:30'
      AND event_time < TIMESTAMP '2024-03-03 18:01:30'
), recomputed AS (
    SELECT *, TIMESTAMP '2024-03-12' AS loaded_at FROM ({{metric_rows}})
)
SELECT * FROM stored_metrics ANTI JOIN recomputed USING (window_start, product_category)
UNION ALL
SELECT * FROM recomputed
