SELECT window_start, product_category,
       CAST(sum(n) AS INTEGER) AS order_volume,
       list({'continent': continent, 'order_volume': n} ORDER BY continent) AS volume_by_continent,
       CAST(count(*) AS INTEGER) AS continent_count,
       first(continent ORDER BY n DESC, continent) AS top_continent,
       max(n) AS top_continent_volume
FROM (
    SELECT window_start, product_category, continent, CAST(count(*) AS INTEGER) AS n
    FROM ({{complete_orders}})
    GROUP BY ALL
)
GROUP BY window_start, product_category
