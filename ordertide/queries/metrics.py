"""Queries that compute 30-second metrics from typed orders, together or individually."""

from pyspark.sql import DataFrame, SparkSession

from ordertide.operators import metrics
from ordertide.operators.constraints import filter_valid_rows
from ordertide.plans.rebuild import summarize_orders
from ordertide.queries._inputs import (
    LOAD_TIME,
    read_landed_orders,
    read_stored_metrics,
    read_windowed_orders,
)
from ordertide.schemas import KEY
from ordertide.scratch import new_scratch_path
from ordertide.sources.store import Quarantine


def metrics_in_30_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, average order value, volume and distinct products by window and category."""
    quarantine = Quarantine(spark, new_scratch_path(spark, "quarantine"))
    return summarize_orders(read_landed_orders(spark, data_dir), quarantine, LOAD_TIME)


def metrics_window_product_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metrics with each row listing its window's products across all categories."""
    return filter_valid_rows(
        metrics.compute_metrics(
            read_windowed_orders(spark, data_dir), LOAD_TIME, "window"
        )
    )


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete order with the start of its 30-second tumbling window."""
    return read_windowed_orders(spark, data_dir)


def revenue_per_window_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per window and category, without applying the stored table's constraints."""
    return metrics.compute_category_sales(read_windowed_orders(spark, data_dir)).select(
        *KEY, "revenue"
    )


def avg_order_value_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average order value per window and category, rounded once to cents."""
    return metrics.compute_category_sales(read_windowed_orders(spark, data_dir)).select(
        *KEY, "avg_order_value"
    )


def order_volume_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per window and category."""
    return metrics.compute_category_sales(read_windowed_orders(spark, data_dir)).select(
        *KEY, "order_volume"
    )


def order_volume_per_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per window and continent, a dimension that the stored table doesn't include."""
    return metrics.compute_continent_volume(read_windowed_orders(spark, data_dir))


def continent_breakdown_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each metric row's volume by continent and identify the top continent."""
    return metrics.compute_continent_breakdown(read_windowed_orders(spark, data_dir))


def unique_products_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact list and count of distinct products per window, across all categories."""
    return metrics.compute_unique_products(read_windowed_orders(spark, data_dir))


def unique_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact list and count of distinct products per window and category."""
    return metrics.compute_unique_products(
        read_windowed_orders(spark, data_dir), "product_category"
    )


def stamp_loaded_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows with a single load timestamp, as for a load into another table."""
    return metrics.stamp_loaded_at(read_stored_metrics(spark, data_dir), LOAD_TIME)
