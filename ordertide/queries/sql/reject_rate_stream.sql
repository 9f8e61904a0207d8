SELECT date_trunc('hour', record_time) AS hour_start, count(*) AS record_count,
       count(*) FILTER (status = 'empty') AS empty_records,
       count(*) FILTER (status = 'malformed') AS malformed_records,
       count(*) FILTER (status = 'incomplete') AS incomplete_records,
       count(*) FILTER (status <> 'ok') / count(*) AS reject_rate
FROM ({{decoded_records}})
GROUP BY hour_start
