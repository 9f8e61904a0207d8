SELECT *
FROM stored_metrics
WHERE product_category IN ('Home Audio', 'Bags, Cases', 'Café Supplies')
