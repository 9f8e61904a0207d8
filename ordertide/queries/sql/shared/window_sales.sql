-- Revenue and volume of the landed orders per window and category.
SELECT window_start, product_category,
       CAST(sum(amount) AS DECIMAL(25, 2)) AS revenue, count(*) AS order_volume
FROM ({{complete_orders}})
GROUP BY window_start, product_category
