SELECT covered + INTERVAL 30 SECOND AS gap_start,
       lead(covered) OVER (ORDER BY covered) AS gap_end,
       date_diff('second', gap_start, gap_end) // 30 AS missing_windows
FROM (SELECT DISTINCT time_bucket(INTERVAL 30 SECOND, window_start) AS covered FROM stored_metrics)
QUALIFY missing_windows >= 10
