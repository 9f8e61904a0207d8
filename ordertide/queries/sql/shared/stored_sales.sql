-- The stored rows under short names. "products" is null unless it is a JSON array of strings.
SELECT window_start, product_category, loaded_at,
       revenue_per_window_per_category AS revenue,
       avg_order_value_per_category AS avg_order_value,
       order_volume_per_continent AS order_volume,
       CASE WHEN json_type(listed) = 'ARRAY'
             AND list_has_all(['VARCHAR'], json_type(listed, '$[*]'))
            THEN json_extract_string(listed, '$[*]')
       END AS products
FROM (SELECT *, TRY_CAST(unique_products_ordered_per_window AS JSON) AS listed FROM stored_metrics)
