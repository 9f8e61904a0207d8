SELECT * FROM stored_metrics
