"""Sales reports, rollups and time series."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ordertide.analytics import rollups, sales, series, trends
from ordertide.queries._inputs import orders, read_stored_metrics


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube the four sales metrics by day, category and continent, with subtotals and a grand total."""
    return sales.build_sales_cube(orders(spark, data_dir))


def top_products_per_category_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each category and day."""
    return sales.top_products(orders(spark, data_dir), count=5)


def top_categories_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three categories by revenue in each window, with their revenue share."""
    return sales.top_categories(read_stored_metrics(spark, data_dir), count=3)


def product_window_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index when and how widely each product was ordered, even after its orders have expired."""
    return sales.build_product_index(read_stored_metrics(spark, data_dir))


def metrics_rollup_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored metrics to five-minute, hourly and daily granularity."""
    return rollups.roll_up_by_period(read_stored_metrics(spark, data_dir))


def metrics_dense_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled 30-second series per category for the evening peak on 2024-03-01."""
    start = datetime(2024, 3, 1, 17)
    end = datetime(2024, 3, 1, 19)
    return series.fill_missing_windows(read_stored_metrics(spark, data_dir), start, end)


def metrics_moving_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling five-minute revenue, day-to-date revenue and change from the previous row."""
    return series.compute_rolling_revenue(read_stored_metrics(spark, data_dir))


def revenue_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's daily revenue with the same weekday one week earlier."""
    return trends.week_over_week(read_stored_metrics(spark, data_dir))


def category_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each category's daily revenue to identify growth or decline."""
    return trends.revenue_trend(read_stored_metrics(spark, data_dir))


def smoothed_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each category's hourly revenue as a baseline for alerts."""
    return trends.smoothed_revenue(read_stored_metrics(spark, data_dir), weight=0.1)
