"""PySpark jobs that compute and maintain 30-second sales metrics from an order log."""
