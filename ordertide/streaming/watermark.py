"""Streaming aggregations by window and category, with watermark-based state eviction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    epoch_micros,
    from_epoch_micros,
)
from ordertide.functions.money import amount_or_zero
from ordertide.operators.metrics import sales
from ordertide.operators.orders import (
    LATENESS_SECONDS,
    filter_complete_orders,
    assign_order_windows,
)
from ordertide.schemas import KEY, WINDOW_SECONDS
from ordertide.streaming.runner import Job, Run, start_upsert_stream

# Spark's watermark starts at 1970 and would drop older orders before any window has closed, so
# timestamps are shifted forward by exactly 2,000 years. Progress reports show 4024 for 2024.
_CLOCK_SHIFT_MICROS = 730_485 * DAY * MICROS_PER_SECOND


def with_watermark(
    orders_df: DataFrame, time_column: str, delay_seconds: int
) -> DataFrame:
    """Add ``clock``, a shifted copy of ``time_column``, and watermark it with the given delay."""
    shifted_time = F.timestamp_micros(epoch_micros(time_column) + _CLOCK_SHIFT_MICROS)
    return orders_df.withColumn("clock", shifted_time).withWatermark(
        "clock", f"{delay_seconds} seconds"
    )


def aggregate_with_watermark(
    watermarked_df: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate by ``clock`` window and category, evicting the state of closed windows.

    A window closes in the batch that advances the watermark to its end. If that is batch N, Spark
    drops the window's late orders from batch N + 2 onward.
    """
    window_start = from_epoch_micros(
        F.unix_micros("window.start") - _CLOCK_SHIFT_MICROS
    )
    return (
        watermarked_df.groupBy(
            F.window("clock", f"{WINDOW_SECONDS} seconds"), "product_category"
        )
        .agg(*aggregates)
        .select(window_start.alias("window_start"), "*")
        .drop("window")
    )


def stream_admitted_sales(
    landed: DataFrame,
    table_folder: str,
    run: Run,
    delay_seconds: int = LATENESS_SECONDS,
) -> Job:
    """Maintain revenue and volume totals for orders that arrive before their window closes."""
    orders_df = with_watermark(
        filter_complete_orders(landed), "event_time", delay_seconds
    )
    return start_upsert_stream(
        aggregate_with_watermark(orders_df, *sales()), KEY, table_folder, run
    )


def dropped_orders_report(landed: DataFrame, admitted_sales_df: DataFrame) -> DataFrame:
    """Count the orders that :func:`stream_admitted_sales` admitted and dropped for each key.

    Spark's own metrics count only dropped partial aggregates and have no breakdown by key.
    """
    admitted_count = F.coalesce("order_volume", F.lit(0))
    return (
        assign_order_windows(landed)
        .groupBy(*KEY)
        .agg(F.count("*").alias("total_orders"))
        .join(admitted_sales_df, list(KEY), "left")
        .select(
            *KEY,
            "total_orders",
            admitted_count.alias("admitted_orders"),
            (F.col("total_orders") - admitted_count).alias("dropped_orders"),
            amount_or_zero("revenue").alias("admitted_revenue"),
        )
    )
