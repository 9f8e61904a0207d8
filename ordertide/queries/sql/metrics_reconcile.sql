WITH totals AS (
    SELECT window_start, product_category, CAST(sum(amount) AS DECIMAL(25, 2)) AS revenue,
           count(*) AS order_volume, list_sort(list(DISTINCT product)) AS products
    FROM ({{log_orders}})
    GROUP BY window_start, product_category
)
SELECT window_start, product_category,
       CASE WHEN s.order_volume IS NULL THEN 'missing'
            WHEN l.order_volume IS NULL THEN 'unexpected'
            WHEN s.revenue = l.revenue AND s.order_volume = l.order_volume
             AND s.avg_order_value = l.avg_order_value
             AND list_sort(list_distinct(s.products)) = l.products THEN 'equal'
            ELSE 'different'
       END AS status,
       s.revenue AS stored_revenue, l.revenue AS log_revenue,
       s.order_volume AS stored_volume, l.order_volume AS log_volume
FROM ({{stored_sales}}) s
FULL JOIN (SELECT *, {{average}} AS avg_order_value FROM totals) l
    USING (window_start, product_category)
WHERE CAST(window_start AS DATE) IN (DATE '2024-03-02', DATE '2024-03-03')
