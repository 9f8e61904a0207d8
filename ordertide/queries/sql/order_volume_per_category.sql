SELECT window_start, product_category, order_volume FROM ({{window_sales}})
