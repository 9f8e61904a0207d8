"""Reports, audits, estimates and models over orders, the log and the metrics table."""
