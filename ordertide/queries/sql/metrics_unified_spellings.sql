WITH counted AS (
    SELECT * REPLACE (coalesce(usual_spelling, product_category) AS product_category)
    FROM ({{complete_orders}})
    LEFT JOIN ({{category_spelling_variants}}) USING (product_category)
)
SELECT *, TIMESTAMP '2024-03-12' AS loaded_at FROM ({{metric_rows}})
