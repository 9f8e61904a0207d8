"""Roll up the 30-second metrics into longer periods."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.clock import DAY, HOUR, to_utc_date, floor_time
from ordertide.functions.text import parse_product_list
from ordertide.operators.metrics import (
    average_order_value,
    sales,
    sales_rollup_aggregates,
)
from ordertide.operators.parsing import with_parsed_column
from ordertide.operators.window_counts import counts_by_slot, slot_index, slot_start
from ordertide.schemas import PRODUCTS, REVENUE, VOLUME, WINDOW_SECONDS

HOUR_KEY = ("hour_start", "product_category")


def select_sales_metrics(metrics: DataFrame) -> DataFrame:
    """Rename the revenue and volume columns to the short names used in reports."""
    return metrics.withColumnsRenamed({REVENUE: "revenue", VOLUME: "order_volume"})


def with_hour(df: DataFrame) -> DataFrame:
    """Add ``hour_start``, which is ``window_start`` truncated to the hour."""
    return df.withColumn("hour_start", floor_time("window_start", HOUR))


def hourly_totals(metrics: DataFrame) -> DataFrame:
    """Sum revenue and volume per hour and category."""
    return (
        with_hour(select_sales_metrics(metrics))
        .groupBy(*HOUR_KEY)
        .agg(*sales_rollup_aggregates())
    )


def daily_totals(metrics: DataFrame) -> DataFrame:
    """Sum revenue and volume per ``window_date`` and category."""
    window_date = to_utc_date("window_start").alias("window_date")
    return (
        select_sales_metrics(metrics)
        .groupBy(window_date, "product_category")
        .agg(*sales_rollup_aggregates())
    )


def hourly_peaks(orders: DataFrame) -> DataFrame:
    """Return hourly totals of windowed orders with each hour's peak window (earliest on a tie).

    This uses a single aggregation, so it also works on a stream where late orders update windows.
    """
    window_counts = counts_by_slot(slot_index("hour_start"), HOUR // WINDOW_SECONDS)
    peak_windows = F.filter(
        "windows", lambda window: window.orders == F.col("peak_volume")
    )
    return (
        with_hour(orders)
        .groupBy(*HOUR_KEY)
        .agg(*sales(), window_counts.alias("windows"))
        .withColumn("peak_volume", F.array_max("windows.orders"))
        .select(
            *HOUR_KEY,
            "revenue",
            "order_volume",
            F.size("windows").alias("active_windows"),
            slot_start("hour_start", F.array_min(peak_windows.slot)).alias(
                "peak_window_start"
            ),
            "peak_volume",
        )
    )


def roll_up_by_period(
    metrics: DataFrame, lengths: Collection[int] = (300, HOUR, DAY)
) -> DataFrame:
    """Aggregate metrics by category and period, for each period length in seconds.

    Averages are weighted by volume, and the product count is distinct across a period's windows.
    """
    period_key = ["period_seconds", "period_start", "product_category"]

    def explode_periods(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "period_seconds", F.explode(F.lit(sorted(set(lengths))))
        ).withColumn(
            "period_start", floor_time("window_start", F.col("period_seconds"))
        )

    totals_df = (
        explode_periods(select_sales_metrics(metrics))
        .groupBy(*period_key)
        .agg(F.count("*").alias("window_count"), *sales_rollup_aggregates())
        .withColumn("avg_order_value", average_order_value())
    )
    product_counts_df = (
        explode_periods(
            with_parsed_column(metrics, "products", parse_product_list(PRODUCTS))
        )
        .withColumn("product", F.explode("products"))
        .groupBy(*period_key)
        .agg(F.count_distinct("product").alias("product_count"))
    )
    return totals_df.join(product_counts_df, period_key, "left").fillna(
        {"product_count": 0}
    )
