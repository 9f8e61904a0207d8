SELECT window_start, product_category,
       CAST(to_json(list_sort(list(DISTINCT product))) AS VARCHAR) AS products,
       CAST(count(DISTINCT product) AS INTEGER) AS product_count
FROM ({{complete_orders}})
GROUP BY window_start, product_category
