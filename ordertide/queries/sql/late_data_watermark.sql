-- Spark drops an order from the second batch after the one that closed its window.
WITH arrived AS (
    SELECT *, CAST(received_at AS DATE) AS batch FROM ({{complete_orders}})
), batches AS (
    SELECT batch, max(max(event_time)) OVER (
               ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS clock
    FROM (SELECT DISTINCT CAST(received_at AS DATE) AS batch FROM order_events)
    LEFT JOIN arrived USING (batch)
    GROUP BY batch
), judged AS (
    SELECT *, coalesce(window_start + INTERVAL 60 SECOND <= clock, false) AS is_dropped
    FROM arrived JOIN batches USING (batch)
)
SELECT window_start, product_category, count(*) AS total_orders,
       count(*) FILTER (NOT is_dropped) AS admitted_orders,
       count(*) FILTER (is_dropped) AS dropped_orders,
       CAST(sum(if(is_dropped, 0, amount)) AS DECIMAL(25, 2)) AS admitted_revenue
FROM judged
GROUP BY window_start, product_category
