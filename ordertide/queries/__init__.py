"""Predefined queries that run each job and report against one data folder.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. The folder holds the
tables of :mod:`ordertide.sources.dataset` and is read-only: jobs that write get a new folder under
``spark.checkpoint.dir``. The functions only choose inputs and parameters, so they also serve as
usage examples for the library.
"""
