WITH messages AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY record_date) AS day_messages
    FROM (
        SELECT record_time, CAST(record_time AS DATE) AS record_date,
               TRY(decode(record_value)) AS body
        FROM order_log
        WHERE topic = 'orders'
    )
    WHERE TRY(json_type(body)) = 'OBJECT'
), fields AS (
    SELECT *, unnest(json_keys(body)) AS field_name, unnest(json_type(body, '$.*')) AS kind
    FROM messages
), typed AS (
    SELECT *,
           CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN kind = 'VARCHAR' THEN 'string'
                ELSE lower(kind)
           END AS json_type
    FROM fields
)
SELECT record_date, field_name, json_type, count(*) AS message_count, day_messages,
       min(min(record_time)) OVER (PARTITION BY field_name, json_type) AS first_seen
FROM typed
GROUP BY record_date, field_name, json_type, day_messages
