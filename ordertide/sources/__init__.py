"""Data sources and sinks: the order log, file-based tables and the database."""
