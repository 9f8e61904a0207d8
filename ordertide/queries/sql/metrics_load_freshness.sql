WITH delays AS (
    SELECT CAST(window_start AS DATE) AS window_date,
           (epoch_us(loaded_at) - epoch_us(window_start) - 30000000) / 1e6 AS delay
    FROM stored_metrics
)
SELECT window_date, count(*) AS row_count,
       count(*) - count(delay) AS unstamped_rows,
       count(*) FILTER (delay > 30) AS slow_rows,
       list(delay ORDER BY delay NULLS LAST)[(50 * count(delay) + 99) // 100] AS median_lag,
       list(delay ORDER BY delay NULLS LAST)[(95 * count(delay) + 99) // 100] AS p95_lag,
       max(delay) AS max_lag
FROM delays
GROUP BY window_date
