WITH decoded AS ({{decoded_records}})
SELECT * EXCLUDE (topic, record_time) FROM decoded WHERE status = 'ok'
UNION ALL BY NAME
SELECT record_partition, record_offset, status FROM decoded WHERE status <> 'ok'
