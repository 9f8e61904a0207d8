SELECT window_start, product_category, revenue FROM ({{window_sales}})
