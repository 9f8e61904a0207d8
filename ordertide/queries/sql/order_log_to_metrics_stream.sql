{{order_log_to_metrics_batch}}
