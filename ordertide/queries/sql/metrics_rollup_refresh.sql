WITH both_tables AS (
    SELECT *, true AS is_old FROM stored_metrics
    UNION ALL
    SELECT *, false FROM ({{metrics_load}})
), hours AS (
    SELECT date_trunc('hour', window_start) AS hour_start, product_category,
           CAST(sum(if(is_old, revenue_per_window_per_category, 0)) AS DECIMAL(25, 2))
               AS old_revenue,
           CAST(sum(if(is_old, 0, revenue_per_window_per_category)) AS DECIMAL(25, 2)) AS revenue,
           CAST(sum(if(is_old, order_volume_per_continent, 0)) AS BIGINT) AS old_order_volume,
           CAST(sum(if(is_old, 0, order_volume_per_continent)) AS BIGINT) AS order_volume
    FROM both_tables
    GROUP BY ALL
), touched AS (
    SELECT date_trunc('hour', window_start) AS hour_start, product_category FROM ({{winning_rows}})
)
SELECT * FROM hours SEMI JOIN touched USING (hour_start, product_category)
