"""Detect order volume spikes and inactivity gaps per category."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.arrays import array_sum
from ordertide.functions.clock import HOUR, floor_time, interval
from ordertide.operators.window_counts import counts_by_slot, slot_index, slot_start
from ordertide.schemas import TIME, WINDOW_SECONDS


@dataclass(frozen=True)
class SpikeRule:
    """Thresholds for spike detection.

    A window is a spike if it has at least ``min_orders`` orders and more than ``factor`` times the
    mean volume of the preceding ``windows_before`` windows.
    """

    min_orders: int = 5
    factor: int = 3
    windows_before: int = 10

    def __post_init__(self):
        if not 0 < self.windows_before * WINDOW_SECONDS <= HOUR:
            raise ValueError("a window can be compared with at most the hour before it")

    def holds(self) -> Column:
        """Return a predicate for whether a row of :func:`find_spike_candidates` is a spike."""
        return (
            F.col("order_volume") * self.windows_before
            > F.col("previous_volume") * self.factor
        )


def find_spike_candidates(orders: DataFrame, rule: SpikeRule) -> DataFrame:
    """Return the keys that reach ``rule.min_orders``, with their lookback ``previous_volume``.

    Window counts are grouped by hour and category, and orders in an hour's last minutes are also
    assigned to the next hour. This needs only one aggregation, so it works in batch and streaming.
    """
    start, slot = F.col("window_start"), F.col("slot")
    lookback = interval(rule.windows_before * WINDOW_SECONDS)
    hours = F.array_distinct(
        F.array(floor_time(start, HOUR), floor_time(start + lookback, HOUR))
    )
    window_counts = counts_by_slot(
        slot_index("hour_start"), HOUR // WINDOW_SECONDS + rule.windows_before
    )
    preceding_windows = F.filter(
        "windows", lambda other: (slot - other.slot).between(1, rule.windows_before)
    )
    return (
        orders.withColumn("hour_start", F.explode(hours))
        .groupBy("hour_start", "product_category")
        .agg(window_counts.alias("windows"))
        .select("*", F.inline("windows"))
        .filter((slot >= 0) & (F.col("orders") >= rule.min_orders))
        .select(
            slot_start("hour_start", slot).alias("window_start"),
            "product_category",
            F.col("orders").alias("order_volume"),
            array_sum(preceding_windows.orders).alias("previous_volume"),
        )
    )


def get_period_spans(orders: DataFrame, period_seconds: int) -> DataFrame:
    """Return the first and last order time per category and period.

    A period is too short to contain an inactivity gap. Each category is reduced to at most one row
    per period, regardless of its order volume.
    """
    return (
        orders.groupBy(
            "product_category", floor_time("event_time", period_seconds).alias("period")
        )
        .agg(
            F.min("event_time").alias("first_order"),
            F.max("event_time").alias("last_order"),
        )
        .drop("period")
    )


def merge_activity_spans(spans_df: DataFrame, min_gap_seconds: int) -> DataFrame:
    """Sessionize each category's spans, merging those less than ``min_gap_seconds`` apart."""
    window_spec = Window.partitionBy("product_category").orderBy("first_order")
    previous_end = F.max("last_order").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn(
            "after_pause",
            F.col("first_order") >= previous_end + interval(min_gap_seconds),
        )
        .withColumn("span", F.count_if("after_pause").over(window_spec))
        .groupBy("product_category", "span")
        .agg(
            F.min("first_order").alias("first_order"),
            F.max("last_order").alias("last_order"),
        )
        .drop("span")
    )


def find_inactivity_gaps(spans_df: DataFrame) -> DataFrame:
    """Return the gaps between each category's consecutive activity spans."""
    window_spec = Window.partitionBy("product_category").orderBy("first_order")
    return spans_df.select(
        "product_category",
        F.col("last_order").alias("silent_from"),
        F.lead("first_order").over(window_spec).alias("silent_until"),
    ).dropna()


def gaps_to_activity_spans(gaps_df: DataFrame, time_bounds_df: DataFrame) -> DataFrame:
    """Invert :func:`find_inactivity_gaps`, given each category's overall first and last order."""
    ends_df = time_bounds_df.selectExpr(
        "product_category", "last_order AS silent_from", "first_order AS very_first"
    )
    window_spec = Window.partitionBy("product_category").orderBy("silent_from")
    earliest_order_time = F.max("very_first").over(
        Window.partitionBy("product_category")
    )
    return gaps_df.unionByName(ends_df, allowMissingColumns=True).select(
        "product_category",
        F.coalesce(F.lag("silent_until").over(window_spec), earliest_order_time).alias(
            "first_order"
        ),
        F.col("silent_from").alias("last_order"),
    )


def find_inactive_categories(
    time_bounds_df: DataFrame, min_gap_seconds: int
) -> DataFrame:
    """Return categories idle for at least ``min_gap_seconds`` as of the latest order overall."""
    latest_order_time = time_bounds_df.agg(F.max("last_order")).scalar()
    return time_bounds_df.filter(
        latest_order_time >= F.col("last_order") + interval(min_gap_seconds)
    ).select(
        "product_category",
        F.col("last_order").alias("silent_from"),
        F.lit(None).cast(TIME).alias("silent_until"),
    )
