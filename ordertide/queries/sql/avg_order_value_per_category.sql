SELECT window_start, product_category, {{average}} AS avg_order_value FROM ({{window_sales}})
