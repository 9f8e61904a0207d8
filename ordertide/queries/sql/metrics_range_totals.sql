WITH totals AS (
    SELECT request_id, count(s.window_start) AS row_count,
           CAST(coalesce(sum(revenue_per_window_per_category), 0) AS DECIMAL(25, 2)) AS revenue,
           CAST(coalesce(sum(order_volume_per_continent), 0) AS BIGINT) AS order_volume
    FROM range_lookups r
    LEFT JOIN stored_metrics s
        ON s.window_start >= coalesce(r.range_start, TIMESTAMP '-infinity')
       AND s.window_start < coalesce(r.range_end, TIMESTAMP 'infinity')
       AND (r.product_category IS NULL OR r.product_category = s.product_category)
    GROUP BY request_id
)
SELECT *, {{average}} AS avg_order_value FROM totals
