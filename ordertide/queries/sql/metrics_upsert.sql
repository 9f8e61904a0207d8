{{metrics_load}}
