SELECT *
FROM stored_metrics
WHERE window_start >= TIMESTAMP '2024-02-28 18:00:30'
  AND window_start < TIMESTAMP '2024-03-01 18:01:00'
