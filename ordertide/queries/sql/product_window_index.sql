SELECT product, min(window_start) AS first_window, max(window_start) AS last_window,
       count(DISTINCT window_start) AS window_count,
       count(DISTINCT product_category) AS category_count
FROM (SELECT window_start, product_category, unnest(products) AS product FROM ({{stored_sales}}))
GROUP BY product
