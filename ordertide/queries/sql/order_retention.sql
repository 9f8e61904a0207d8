SELECT topic, record_partition, record_offset, record_time, time_type, record_key, record_value
FROM order_log
WHERE record_time >= TIMESTAMP '2024-03-12 18:01:00' - INTERVAL 168 HOUR
