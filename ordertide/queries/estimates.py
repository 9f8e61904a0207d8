"""Approximate aggregations and machine learning queries."""

import json
import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ordertide.analytics import sketches
from ordertide.analytics.anomalies import score_windows
from ordertide.analytics.categorize import categorize_products
from ordertide.analytics.clusters import cluster_profiles
from ordertide.analytics.forecast import forecast_day
from ordertide.analytics.robust_value import compute_clipped_order_stats
from ordertide.plans.rollups import write_product_sketches
from ordertide.queries._inputs import read_landed_orders, orders, read_stored_metrics
from ordertide.scratch import new_scratch_path
from ordertide.sources.files import Folder

_log = logging.getLogger(__name__)


def approx_unique_products_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct products per category by hour, day and overall from stored sketches."""
    folder = new_scratch_path(spark, "sketches")
    stored_sketches = write_product_sketches(orders(spark, data_dir), folder)
    return sketches.estimate_distinct_products(stored_sketches.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per day and category."""
    return sketches.order_value_quantiles(orders(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with at least 0.5% of a day's orders, without counting every product."""
    return sketches.frequent_products(
        orders(spark, data_dir), share=0.005, tolerance=0.001
    )


def robust_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's typical order value after removing outliers."""
    return compute_clipped_order_stats(orders(spark, data_dir), deviations=3, passes=10)


def category_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly order volume per category for 2024-03-11 from the previous nine days."""
    forecast = forecast_day(orders(spark, data_dir), date(2024, 3, 11), training_days=9)
    _report_model_metrics(spark, "forecast-errors", forecast.errors().first().asDict())
    return forecast.hours.drop("baseline_orders")


def category_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group categories into up to four clusters by their time-of-day sales profile."""
    clustering = cluster_profiles(orders(spark, data_dir), groups=4, min_orders=20)
    _report_model_metrics(spark, "mean-profiles", clustering.mean_profiles)
    return clustering.members


def product_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each product that lacks one or was received on or after 2024-03-10."""
    result = categorize_products(
        read_landed_orders(spark, data_dir), train_before=datetime(2024, 3, 10)
    )
    _report_model_metrics(
        spark, "category-accuracy", result.accuracy().first().asDict()
    )
    return result.predictions


def window_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored window's anomaly score relative to its category and time of day."""
    return score_windows(read_stored_metrics(spark, data_dir))


def _report_model_metrics(spark: SparkSession, name: str, figures: dict) -> None:
    """Log a model's summary metrics and save them as JSON."""
    folder = Folder(spark, new_scratch_path(spark, "report"))
    folder.create_text(f"{name}.json", json.dumps(figures))
    _log.info("%s: %s, saved in %s", name, figures, folder.path)
