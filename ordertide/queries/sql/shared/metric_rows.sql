-- The rows that the table can hold for the relation "counted", without their load time.
SELECT *
FROM (
    SELECT window_start,
           product_category,
           TRY_CAST(revenue AS DECIMAL(15, 2)) AS revenue_per_window_per_category,
           TRY_CAST({{average}} AS DECIMAL(10, 2)) AS avg_order_value_per_category,
           TRY_CAST(order_volume AS INTEGER) AS order_volume_per_continent,
           CAST(to_json(products) AS VARCHAR) AS unique_products_ordered_per_window
    FROM (
        SELECT window_start, product_category, sum(amount) AS revenue, count(*) AS order_volume,
               list_sort(list(DISTINCT product)) AS products
        FROM counted
        WHERE length(product_category) <= 400
        GROUP BY window_start, product_category
    )
)
WHERE COLUMNS(*) IS NOT NULL
