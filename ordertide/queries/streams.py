"""Streaming queries. Each runs until all input is consumed and returns its final table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.clock import to_utc_date, in_time_range
from ordertide.queries._inputs import read_landed_orders, get_log_path
from ordertide.scratch import new_scratch_path
from ordertide.sources.arrivals import Playback
from ordertide.sources.dataset import Dataset
from ordertide.sources.log import ORDER_TOPIC
from ordertide.streaming import alerts, live_tables, metrics, watermark
from ordertide.streaming.archive import archive_log
from ordertide.streaming.closed_windows import stream_closed_windows
from ordertide.streaming.runner import LogJob, OrderJob, Run, run_playback


def order_log_to_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full order log into a file-based metrics table."""
    return _run_log_job(spark, data_dir, metrics.stream_log_to_table)


def metrics_stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table snapshots after stopping a stream mid-window and after resuming from its checkpoint."""
    before_stop = in_time_range("record_time", None, datetime(2024, 3, 7, 18, 0, 45))
    playback = Playback(
        Dataset(spark, data_dir).read("order_log"), F.when(before_stop, 1).otherwise(2)
    )
    table_path = new_scratch_path(spark, "table")
    run_config = Run(new_scratch_path(spark, "checkpoint"))

    def process_slice(slice_number: int, stage: str) -> DataFrame:
        playback.deliver(slice_number)
        metrics_df = metrics.stream_log_to_table(
            spark, playback.inbox, ORDER_TOPIC, table_path, run_config
        ).wait()
        return metrics_df.select(F.lit(stage).alias("stage"), "*")

    return process_slice(1, "stopped").union(process_slice(2, "resumed"))


def order_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the order topic's raw records, partitioned by date."""
    return _run_log_job(spark, data_dir, archive_log).withColumn(
        "record_date", to_utc_date("record_time")
    )


def order_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the records, bytes and offsets consumed from the order topic by hour."""
    return _run_log_job(spark, data_dir, live_tables.stream_partition_traffic)


def continent_volume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain order counts per window and continent directly from the log."""
    return _run_log_job(spark, data_dir, live_tables.stream_continent_volume)


def reject_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected log messages by hour and rejection reason."""
    return _run_log_job(spark, data_dir, live_tables.stream_reject_rate)


def metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the metrics table from a stream of typed orders."""
    return _run_order_job(spark, data_dir, metrics.stream_orders_to_table)


def metrics_stream_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the metrics table, deduplicating messages from producer retries."""
    return _run_order_job(spark, data_dir, metrics.stream_distinct_orders)


def sliding_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category revenue and average order value over five-minute windows sliding every minute."""
    return _run_order_job(spark, data_dir, live_tables.stream_sliding_revenue)


def hourly_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly totals per category, including each hour's peak window."""
    return _run_order_job(spark, data_dir, live_tables.stream_hourly_rollup)


def approx_unique_products_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct product count per window using bounded state."""
    return _run_order_job(spark, data_dir, live_tables.stream_product_estimates)


def volume_spike_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on windows where a category's order volume spikes above its trailing five-minute baseline."""
    return _run_order_job(spark, data_dir, alerts.stream_volume_spikes)


def category_silence_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of an hour or more in a category's orders, which suggest a producer failure."""
    return _run_order_job(spark, data_dir, alerts.stream_silences)


def late_data_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders accepted and dropped per key by a 30-second watermark, with one batch per day."""
    accepted_df = _run_in_arrival_order(
        spark, data_dir, watermark.stream_admitted_sales, days_per_batch=1
    )
    return watermark.dropped_orders_report(
        read_landed_orders(spark, data_dir), accepted_df
    )


def metrics_stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the metric rows for each closed window exactly once."""
    return _run_in_arrival_order(
        spark, data_dir, stream_closed_windows, days_per_batch=7
    )


def metrics_stream_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics over arrival-time windows, so no order is considered late."""
    return _run_in_arrival_order(
        spark, data_dir, metrics.stream_by_arrival, days_per_batch=7
    )


def _run_log_job(spark: SparkSession, data_dir: str, start: LogJob) -> DataFrame:
    table_path = new_scratch_path(spark, "table")
    run_config = Run(new_scratch_path(spark, "checkpoint"))
    return start(
        spark, get_log_path(spark, data_dir), ORDER_TOPIC, table_path, run_config
    ).wait()


def _run_order_job(spark: SparkSession, data_dir: str, start: OrderJob) -> DataFrame:
    table_path = new_scratch_path(spark, "table")
    run_config = Run(new_scratch_path(spark, "checkpoint"))
    return start(
        Dataset(spark, data_dir).stream("order_events"), table_path, run_config
    ).wait()


def _run_in_arrival_order(
    spark: SparkSession, data_dir: str, start: OrderJob, days_per_batch: int
) -> DataFrame:
    playback = Playback.by_arrival(read_landed_orders(spark, data_dir), days_per_batch)
    table_path = new_scratch_path(spark, "table")
    checkpoint_path = new_scratch_path(spark, "checkpoint")
    return run_playback(playback, start, table_path, checkpoint_path)
