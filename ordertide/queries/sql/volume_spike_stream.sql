SELECT window_start, product_category, order_volume,
       CAST(coalesce(sum(order_volume) OVER (
           PARTITION BY product_category ORDER BY window_start
           RANGE BETWEEN INTERVAL 300 SECOND PRECEDING AND INTERVAL 30 SECOND PRECEDING
       ), 0) AS BIGINT) AS previous_volume
FROM ({{window_sales}})
QUALIFY order_volume >= 5 AND order_volume > 0.3 * previous_volume
