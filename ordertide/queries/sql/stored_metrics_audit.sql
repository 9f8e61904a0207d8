SELECT *
FROM (
    SELECT window_start, product_category,
           epoch_us(window_start) % 30000000 <> 0 AS off_grid,
           order_volume < 1 AS bad_volume,
           coalesce(avg_order_value <> {{average}}, false) AS bad_average,
           coalesce(len(products) = 0 OR list_unique(products) < len(products)
                    OR len(products) > order_volume, true) AS bad_products
    FROM ({{stored_sales}})
)
WHERE off_grid OR bad_volume OR bad_average OR bad_products
