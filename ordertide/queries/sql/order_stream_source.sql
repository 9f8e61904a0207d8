SELECT date_trunc('hour', record_time) AS hour_start, record_partition,
       count(*) AS record_count,
       count(*) - count(record_key) AS unkeyed_records,
       CAST(coalesce(sum(octet_length(record_value)), 0) AS BIGINT) AS value_bytes,
       min(record_offset) AS first_offset,
       max(record_offset) AS last_offset
FROM order_log
WHERE topic = 'orders'
GROUP BY ALL
