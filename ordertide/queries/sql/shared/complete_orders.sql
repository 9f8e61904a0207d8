-- The landed orders without a null, each with its 30-second window.
SELECT *, time_bucket(INTERVAL 30 SECOND, event_time) AS window_start
FROM order_events
WHERE COLUMNS(*) IS NOT NULL
