SELECT product_category, order_count,
       first_value(product_category) OVER (variants ORDER BY order_count DESC, product_category)
           AS usual_spelling,
       CAST(count(*) OVER variants AS INTEGER) AS spelling_count
FROM (
    SELECT product_category, count(*) AS order_count
    FROM order_events
    WHERE product_category IS NOT NULL
    GROUP BY product_category
)
WINDOW variants AS (
    PARTITION BY regexp_replace(trim(lower(nfc_normalize(product_category)), ' '), ' +', ' ', 'g')
)
QUALIFY spelling_count > 1
