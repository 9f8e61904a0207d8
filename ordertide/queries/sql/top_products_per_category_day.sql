SELECT order_date, product_category,
       CAST(row_number() OVER (PARTITION BY order_date, product_category
                               ORDER BY revenue DESC, product) AS INTEGER) AS place,
       product, revenue, order_volume
FROM (
    SELECT CAST(event_time AS DATE) AS order_date, product_category, product,
           CAST(sum(amount) AS DECIMAL(25, 2)) AS revenue, count(*) AS order_volume
    FROM ({{complete_orders}})
    GROUP BY ALL
)
QUALIFY place <= 5
