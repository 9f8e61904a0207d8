SELECT * REPLACE (TIMESTAMP '2024-03-12' AS loaded_at) FROM stored_metrics
