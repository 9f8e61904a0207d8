"""Shared query inputs and settings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ordertide.operators.orders import filter_complete_orders, assign_order_windows
from ordertide.scratch import new_scratch_path
from ordertide.sources.dataset import Dataset
from ordertide.sources.store import METRICS_LAYOUT
from ordertide.sources.table import DailyTable

LOAD_TIME = datetime(2024, 3, 12)


def read_landed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("order_events")


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_complete_orders(read_landed_orders(spark, data_dir))


def read_windowed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_order_windows(read_landed_orders(spark, data_dir))


def read_stored_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("stored_metrics")


def read_staged_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("metric_loads")


def get_log_path(spark: SparkSession, data_dir: str) -> str:
    return Dataset(spark, data_dir).path("order_log")


def copy_stored_metrics(spark: SparkSession, data_dir: str) -> str:
    """Copy the stored metrics to a scratch table that a job can modify, and return its path."""
    folder = new_scratch_path(spark, "metrics")
    DailyTable(spark, folder, METRICS_LAYOUT).overwrite(
        read_stored_metrics(spark, data_dir)
    )
    return folder
