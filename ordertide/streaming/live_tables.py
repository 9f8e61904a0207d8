"""Streaming jobs that maintain auxiliary aggregate tables. Late orders are always included."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.analytics.rollups import HOUR_KEY, hourly_peaks
from ordertide.analytics.sketches import product_estimate, product_sketch
from ordertide.functions.clock import HOUR, floor_time
from ordertide.operators.messages import OK, REJECT_REASONS, decode, log_orders
from ordertide.operators.metrics import (
    average_order_value,
    compute_continent_volume,
    sales,
)
from ordertide.operators.orders import (
    filter_complete_orders,
    with_tumbling_window,
    assign_order_windows,
)
from ordertide.schemas import KEY
from ordertide.sources.log import stream_log
from ordertide.streaming.runner import Job, Run, start_upsert_stream


def stream_partition_traffic(
    spark: SparkSession, source: str, topic: str, table_folder: str, run: Run
) -> Job:
    """Track record counts, bytes and offsets per hour and log partition to reveal skew."""
    updates = (
        stream_log(spark, source, topic)
        .groupBy(
            floor_time("record_time", HOUR).alias("hour_start"), "record_partition"
        )
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(F.col("record_key").isNull()).alias("unkeyed_records"),
            F.coalesce(F.sum(F.length("record_value")), F.lit(0)).alias("value_bytes"),
            F.min("record_offset").alias("first_offset"),
            F.max("record_offset").alias("last_offset"),
        )
    )
    return start_upsert_stream(
        updates, ("hour_start", "record_partition"), table_folder, run
    )


def stream_continent_volume(
    spark: SparkSession, source: str, topic: str, table_folder: str, run: Run
) -> Job:
    """Count orders per window and continent directly from the log, skipping invalid messages."""
    updates = compute_continent_volume(
        with_tumbling_window(log_orders(stream_log(spark, source, topic)))
    )
    return start_upsert_stream(
        updates, ("window_start", "continent"), table_folder, run
    )


def stream_reject_rate(
    spark: SparkSession, source: str, topic: str, table_folder: str, run: Run
) -> Job:
    """Track the hourly reject rate of log records, with counts by rejection reason."""
    status = F.col("status")
    updates = (
        decode(stream_log(spark, source, topic))
        .groupBy(floor_time("record_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("record_count"),
            *(
                F.count_if(status == reason).alias(f"{reason}_records")
                for reason in REJECT_REASONS
            ),
            (F.count_if(status != OK) / F.count("*")).alias("reject_rate"),
        )
    )
    return start_upsert_stream(updates, ("hour_start",), table_folder, run)


def stream_sliding_revenue(
    landed: DataFrame,
    table_folder: str,
    run: Run,
    length: str = "5 minutes",
    step: str = "1 minute",
) -> Job:
    """Track revenue, order volume and average order value per category over sliding windows."""
    updates = (
        filter_complete_orders(landed)
        .groupBy(F.window("event_time", length, step), "product_category")
        .agg(*sales())
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "product_category",
            "revenue",
            "order_volume",
            average_order_value().cast("decimal(12,2)").alias("avg_order_value"),
        )
    )
    return start_upsert_stream(updates, KEY, table_folder, run)


def stream_product_estimates(landed: DataFrame, table_folder: str, run: Run) -> Job:
    """Track order volume and approximate distinct products, with one bounded sketch per window."""
    updates = (
        assign_order_windows(landed)
        .groupBy("window_start")
        .agg(F.count("*").alias("order_volume"), product_estimate(product_sketch()))
    )
    return start_upsert_stream(updates, ("window_start",), table_folder, run)


def stream_hourly_rollup(landed: DataFrame, table_folder: str, run: Run) -> Job:
    """Track hourly totals per category, with each hour's peak 30-second window."""
    return start_upsert_stream(
        hourly_peaks(assign_order_windows(landed)), HOUR_KEY, table_folder, run
    )
