WITH positions AS (
    SELECT topic, record_partition, arg_max(next_offset, commit_id) AS next_offset
    FROM offset_commits
    WHERE consumer_group = 'metrics_writer'
    GROUP BY ALL
), counted AS (
    SELECT *
    FROM ({{log_orders}}) LEFT JOIN positions USING (topic, record_partition)
    QUALIFY bool_or(coalesce(record_offset >= next_offset, true))
            OVER (PARTITION BY window_start, product_category)
)
SELECT *, CAST(NULL AS TIMESTAMP) AS loaded_at FROM ({{metric_rows}})
