"""Lookup queries against the stored metrics table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ordertide.operators import lookups
from ordertide.queries._inputs import read_stored_metrics
from ordertide.sources.dataset import Dataset


def metrics_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full time series for three selected categories."""
    categories = ["Home Audio", "Bags, Cases", "Café Supplies"]
    return lookups.filter_by_category(read_stored_metrics(spark, data_dir), categories)


def metrics_by_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose window starts within a time range spanning the 2024 leap day."""
    start = datetime(2024, 2, 28, 18, 0, 30)
    end = datetime(2024, 3, 1, 18, 1)
    return lookups.filter_by_time_range(
        read_stored_metrics(spark, data_dir), start, end
    )


def metrics_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the rows for a large set of primary keys."""
    return lookups.filter_by_keys(
        read_stored_metrics(spark, data_dir),
        Dataset(spark, data_dir).read("key_lookups"),
    )


def metrics_as_of_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each lookup's category as of the lookup time."""
    return lookups.as_of(
        read_stored_metrics(spark, data_dir),
        Dataset(spark, data_dir).read("key_lookups"),
    )


def metrics_range_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, volume and average order value per requested category and time range."""
    requests = Dataset(spark, data_dir).read("range_lookups")
    return lookups.compute_range_totals(read_stored_metrics(spark, data_dir), requests)
