SELECT window_start,
       CAST(row_number() OVER (same_start ORDER BY revenue DESC, product_category) AS INTEGER)
           AS place,
       product_category, revenue,
       CASE WHEN sum(revenue) OVER same_start > 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER same_start AS DOUBLE)
       END AS revenue_share
FROM ({{stored_sales}})
WINDOW same_start AS (PARTITION BY window_start)
QUALIFY place <= 3
