WITH incoming AS ({{winning_rows}})
SELECT * FROM stored_metrics ANTI JOIN incoming USING (window_start, product_category)
UNION ALL
SELECT * FROM incoming
