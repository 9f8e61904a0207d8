SELECT * FROM stored_metrics SEMI JOIN key_lookups USING (window_start, product_category)
