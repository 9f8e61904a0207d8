"""Hourly rollup tables: incrementally refreshed totals and distinct-product sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.analytics.rollups import HOUR_KEY, hourly_totals, with_hour
from ordertide.analytics.sketches import hourly_sketches
from ordertide.functions.clock import HOUR, epoch_micros
from ordertide.functions.money import amount_or_zero
from ordertide.operators.joins import lookup_join
from ordertide.operators.lookups import build_time_pruning_filter
from ordertide.schemas import BYTES, LONG, TEXT, TIME, TOTAL, columns
from ordertide.scratch import materialize
from ordertide.sources.layout import Layout
from ordertide.sources.table import DailyTable

HOURLY_ROLLUP_LAYOUT = Layout.keyed(
    columns(hour_start=TIME, product_category=TEXT, revenue=TOTAL, order_volume=LONG),
    HOUR_KEY,
)
HOURLY_SKETCHES_LAYOUT = Layout.keyed(
    columns(hour_start=TIME, product_category=TEXT, order_volume=LONG, sketch=BYTES),
    HOUR_KEY,
)


def write_product_sketches(orders: DataFrame, table_folder: str) -> DailyTable:
    """Write one bounded-size sketch per hour and category instead of full product lists."""
    table = DailyTable(orders.sparkSession, table_folder, HOURLY_SKETCHES_LAYOUT)
    table.overwrite(hourly_sketches(orders))
    return table


def build_rollup(metrics: DataFrame, rollup_folder: str) -> DailyTable:
    """Write revenue and volume per hour and category for all of ``metrics``."""
    rollup = DailyTable(metrics.sparkSession, rollup_folder, HOURLY_ROLLUP_LAYOUT)
    rollup.overwrite(hourly_totals(metrics))
    return rollup


def refresh_rollup(
    metrics: DataFrame, changes: DataFrame, rollup_folder: str
) -> DataFrame:
    """Recompute from ``metrics`` only the hours and categories affected by ``changes``.

    ``metrics`` must already include the changes. Totals are re-aggregated rather than adjusted, so
    the refresh is idempotent. Returns each affected key with its old and new revenue and volume.
    """
    rollup = DailyTable(changes.sparkSession, rollup_folder, HOURLY_ROLLUP_LAYOUT)
    affected_keys = with_hour(changes).select(*HOUR_KEY).distinct()
    pruned_metrics = metrics.filter(
        build_time_pruning_filter(changes, epoch_micros("window_start"), HOUR)
    )
    affected_metrics = lookup_join(
        with_hour(pruned_metrics), affected_keys, HOUR_KEY, "left_semi"
    )
    new_totals = materialize(hourly_totals(affected_metrics))
    old_totals = rollup.read_around(new_totals).withColumnsRenamed(
        {"revenue": "old_revenue", "order_volume": "old_order_volume"}
    )
    rollup.upsert(new_totals)
    return new_totals.join(old_totals, list(HOUR_KEY), "left").select(
        *HOUR_KEY,
        amount_or_zero("old_revenue").alias("old_revenue"),
        "revenue",
        F.coalesce("old_order_volume", F.lit(0)).alias("old_order_volume"),
        "order_volume",
    )
