-- The valid staged rows of the loads that hold no key twice, in the table's types.
SELECT * EXCLUDE (row_id, copies)
FROM (
    SELECT load_id, conformed.*,
           count(*) OVER (PARTITION BY load_id, window_start, product_category) AS copies
    FROM ({{metrics_conform}}) conformed
    JOIN (SELECT row_id, load_id FROM metric_loads) USING (row_id)
)
QUALIFY max(copies) OVER (PARTITION BY load_id) = 1
