SELECT topic, record_partition, record_offset, record_time, time_type, record_key, record_value,
       CAST(record_time AS DATE) AS record_date
FROM order_log
WHERE topic = 'orders'
