"""Backfill a time range of the metrics table from the retained log."""

from datetime import datetime

from pyspark.sql import SparkSession

from ordertide.functions.clock import (
    as_utc,
    ceil_datetime,
    floor_datetime,
    in_time_range,
)
from ordertide.operators.messages import log_orders
from ordertide.operators.metrics import compute_metrics
from ordertide.operators.orders import with_tumbling_window
from ordertide.plans.coverage import Coverage, log_start, report_coverage
from ordertide.schemas import WINDOW_SECONDS
from ordertide.scratch import materialize
from ordertide.session import run_concurrently
from ordertide.sources.log import read_log
from ordertide.sources.store import MetricsStore


def align_to_windows(start: datetime, end: datetime) -> tuple[datetime, datetime]:
    """Widen ``[start, end)`` to window boundaries so partial windows never overwrite full ones."""
    if as_utc(start) >= as_utc(end):
        raise ValueError(f"the range from {start} to {end} is empty")
    return floor_datetime(start, WINDOW_SECONDS), ceil_datetime(end, WINDOW_SECONDS)


def replay(
    spark: SparkSession,
    source: str,
    topic: str,
    store: MetricsStore,
    start: datetime,
    end: datetime,
    loaded_at: datetime | None = None,
) -> Coverage:
    """Recompute and upsert metrics for orders in the event-time range, keeping other stored rows.

    The whole topic is scanned, because a late or misdated order may be at any offset. Rows that
    predate the start of the log may be missing expired orders, and are reported.

    A recomputed row that violates the table's constraints is quarantined, and the stored row for
    its key is kept.
    """
    start, end = align_to_windows(start, end)
    records = read_log(spark, source, topic)
    orders = log_orders(records).filter(in_time_range("event_time", start, end))
    metrics = materialize(compute_metrics(with_tumbling_window(orders), loaded_at))
    coverage, _ = run_concurrently(
        spark,
        lambda: report_coverage(
            log_start(records), metrics, "were replayed from what is left"
        ),
        lambda: store.replace_keys(metrics, withdraw_invalid=False),
    )
    return coverage
