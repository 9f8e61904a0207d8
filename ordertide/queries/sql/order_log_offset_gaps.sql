SELECT topic, record_partition,
       lag(record_offset) OVER in_order + 1 AS first_missing,
       record_offset - 1 AS last_missing,
       record_offset - lag(record_offset) OVER in_order - 1 AS missing_records,
       lag(record_time) OVER in_order AS time_before,
       record_time AS time_after
FROM order_log
WINDOW in_order AS (PARTITION BY topic, record_partition ORDER BY record_offset)
QUALIFY missing_records > 0
