"""Data quality checks for the stored metrics and landed orders."""

from pyspark.sql import DataFrame, SparkSession

from ordertide.analytics import order_quality, table_health
from ordertide.queries._inputs import read_landed_orders, orders, read_stored_metrics


def stored_metrics_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that satisfy the table's constraints but are internally inconsistent."""
    return table_health.find_inconsistent_rows(read_stored_metrics(spark, data_dir))


def metrics_outage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of five minutes or more in which the table has no rows."""
    return table_health.find_outage_gaps(
        read_stored_metrics(spark, data_dir), min_windows=10
    )


def metrics_load_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latency between window end and load time for each day."""
    return table_health.compute_load_latency(read_stored_metrics(spark, data_dir))


def watermark_delay_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order count and revenue that each candidate watermark delay would drop."""
    return order_quality.compute_watermark_losses(orders(spark, data_dir))


def resent_order_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much duplicate orders inflate each metric row."""
    return order_quality.compute_duplicate_overcount(orders(spark, data_dir))


def category_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories whose metrics are split across spellings, with their canonical spelling."""
    return order_quality.find_spelling_variants(read_landed_orders(spark, data_dir))
