WITH times AS (SELECT DISTINCT product_category, event_time FROM ({{complete_orders}}))
SELECT product_category, event_time AS silent_from,
       lead(event_time) OVER (PARTITION BY product_category ORDER BY event_time) AS silent_until
FROM times
QUALIFY coalesce(silent_until, (SELECT max(event_time) FROM times))
        >= silent_from + INTERVAL 3600 SECOND
