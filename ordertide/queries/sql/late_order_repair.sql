WITH counted AS ({{complete_orders}}), late AS (
    SELECT window_start, product_category, count(*) AS late_orders
    FROM counted
    WHERE received_at >= window_start + INTERVAL 60 SECOND
    GROUP BY ALL
)
SELECT m.*, CAST(NULL AS TIMESTAMP) AS loaded_at, late_orders
FROM ({{metric_rows}}) m JOIN late USING (window_start, product_category)
