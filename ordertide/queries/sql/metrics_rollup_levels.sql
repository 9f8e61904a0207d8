WITH totals AS (
    SELECT period_seconds, time_bucket(to_seconds(period_seconds), window_start) AS period_start,
           product_category, count(*) AS window_count,
           CAST(sum(revenue) AS DECIMAL(25, 2)) AS revenue,
           CAST(sum(order_volume) AS BIGINT) AS order_volume,
           CAST(list_unique(flatten(list(coalesce(products, [])))) AS BIGINT) AS product_count
    FROM (SELECT *, unnest([300, 3600, 86400]) AS period_seconds FROM ({{stored_sales}}))
    GROUP BY period_seconds, period_start, product_category
)
SELECT * EXCLUDE (product_count), {{average}} AS avg_order_value, product_count FROM totals
