-- The well-formed messages of the order topic, each with its 30-second window.
SELECT *, time_bucket(INTERVAL 30 SECOND, event_time) AS window_start
FROM ({{decoded_records}})
WHERE status = 'ok'
