-- Each record of the order topic with its status and whatever order fields can be read.
WITH texts AS (
    SELECT *, TRY(decode(record_value)) AS message FROM order_log WHERE topic = 'orders'
), objects AS (
    SELECT *, CASE WHEN TRY(json_type(message)) = 'OBJECT' THEN message END AS body FROM texts
), fields AS (
    SELECT *,
           body ->> '$.order_id' AS order_id,
           body ->> '$.event_time' AS time_text,
           body ->> '$.product' AS product,
           body ->> '$.product_category' AS product_category,
           body ->> '$.continent' AS continent,
           body ->> '$.amount' AS amount_text
    FROM objects
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(
                    time_text,
                    '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
                THEN TRY_CAST(regexp_replace(time_text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                     - coalesce(TRY_CAST(ltrim(regexp_extract(time_text, '[+-]\d\d:\d\d$'), '+')
                                         || ':00' AS INTERVAL), INTERVAL 0 SECOND)
           END AS event_time,
           CASE WHEN json_type(body, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(amount_text AS DECIMAL(12, 2))
           END AS amount
    FROM fields
)
SELECT topic, record_partition, record_offset, record_time,
       CASE WHEN coalesce(octet_length(record_value), 0) = 0 THEN 'empty'
            WHEN body IS NULL
              OR (time_text IS NOT NULL AND event_time IS NULL)
              OR (amount_text IS NOT NULL AND amount IS NULL) THEN 'malformed'
            WHEN order_id IS NULL OR event_time IS NULL OR product IS NULL
              OR product_category IS NULL OR continent IS NULL OR amount IS NULL THEN 'incomplete'
            ELSE 'ok'
       END AS status,
       order_id, event_time, product, product_category, continent, amount
FROM typed
