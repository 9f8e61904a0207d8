"""Data quality checks for the metrics table: accuracy, consistency, completeness and freshness."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.clock import (
    MICROS_PER_SECOND,
    to_utc_date,
    epoch_micros,
    floor_time,
    interval,
    in_time_range,
)
from ordertide.functions.money import average
from ordertide.functions.text import parse_product_list, products_to_json
from ordertide.operators.metrics import average_order_value, compute_window_totals
from ordertide.operators.parsing import with_parsed_column
from ordertide.operators.quantiles import exact_percentiles
from ordertide.operators.running import pair_consecutive_items
from ordertide.schemas import AVERAGE, KEY, PRODUCTS, REVENUE, VOLUME, WINDOW_SECONDS


def reconcile(
    metrics: DataFrame, orders: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compare stored metrics in ``[start, end)`` with metrics recomputed from windowed ``orders``.

    A key's ``status`` is ``missing`` (not stored), ``unexpected`` (no orders), ``equal`` or
    ``different``. Product lists are compared as sets.
    """
    in_range = in_time_range("window_start", start, end)
    metrics_match = (
        (F.col(REVENUE) == F.col("revenue"))
        & (F.col(VOLUME) == F.col("order_volume"))
        & (F.col(AVERAGE) == average_order_value())
        & (
            products_to_json(F.array_distinct(parse_product_list(PRODUCTS)))
            == F.col("products")
        )
    )
    status = (
        F.when(F.col(VOLUME).isNull(), "missing")
        .when(F.col("order_volume").isNull(), "unexpected")
        .when(metrics_match, "equal")
        .otherwise("different")
    )
    return (
        metrics.filter(in_range)
        .join(compute_window_totals(orders.filter(in_range)), list(KEY), "full")
        .select(
            *KEY,
            status.alias("status"),
            F.col(REVENUE).alias("stored_revenue"),
            F.col("revenue").alias("log_revenue"),
            F.col(VOLUME).alias("stored_volume"),
            F.col("order_volume").alias("log_volume"),
        )
    )


def find_inconsistent_rows(metrics: DataFrame) -> DataFrame:
    """Find rows that satisfy the constraints but are internally inconsistent, with a flag per check."""
    volume = F.col(VOLUME)
    products = F.col("products")
    product_count = F.size(products)
    products_valid = product_count.between(1, volume) & (
        F.size(F.array_distinct(products)) == product_count
    )
    flags = with_parsed_column(
        metrics, "products", parse_product_list(PRODUCTS)
    ).select(
        *KEY,
        (F.col("window_start") != floor_time("window_start", WINDOW_SECONDS)).alias(
            "off_grid"
        ),
        (volume < 1).alias("bad_volume"),
        ((volume >= 1) & (F.col(AVERAGE) != average(F.col(REVENUE), volume))).alias(
            "bad_average"
        ),
        (products.isNull() | ~products_valid).alias("bad_products"),
    )
    return flags.filter("off_grid OR bad_volume OR bad_average OR bad_products")


def find_outage_gaps(metrics: DataFrame, min_windows: int = 10) -> DataFrame:
    """Find gaps of at least ``min_windows`` consecutive windows in which no category has a row."""
    covered_windows = metrics.select(
        floor_time("window_start", WINDOW_SECONDS).alias("covered")
    ).distinct()
    gap_start = F.col("before") + interval(WINDOW_SECONDS)
    gap_seconds = (F.col("after") - gap_start).cast("long")
    gaps = pair_consecutive_items(
        covered_windows, series=[], block=to_utc_date("covered"), item=F.col("covered")
    ).select(
        gap_start.alias("gap_start"),
        F.col("after").alias("gap_end"),
        (gap_seconds / WINDOW_SECONDS).cast("long").alias("missing_windows"),
    )
    return gaps.filter(F.col("missing_windows") >= min_windows)


def compute_load_latency(
    metrics: DataFrame, slow_threshold_seconds: int = 30
) -> DataFrame:
    """Compute exact daily statistics of the latency from window end to load time, in seconds."""
    lag_micros = (
        epoch_micros("loaded_at")
        - epoch_micros("window_start")
        - WINDOW_SECONDS * MICROS_PER_SECOND
    )
    lags = metrics.select(
        to_utc_date("window_start").alias("window_date"), lag_micros.alias("lag")
    )
    daily_stats = lags.groupBy("window_date").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("lag").isNull()).alias("unstamped_rows"),
        F.count_if(F.col("lag") > slow_threshold_seconds * MICROS_PER_SECOND).alias(
            "slow_rows"
        ),
        F.max("lag").alias("max_lag"),
    )
    percentiles = exact_percentiles(
        lags, ["window_date"], "lag", median_lag=50, p95_lag=95
    )
    return daily_stats.join(percentiles, "window_date", "left").select(
        "window_date",
        "row_count",
        "unstamped_rows",
        "slow_rows",
        *(
            (F.col(name) / MICROS_PER_SECOND).alias(name)
            for name in ("median_lag", "p95_lag", "max_lag")
        ),
    )
