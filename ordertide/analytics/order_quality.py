"""Data quality checks on landed orders: duplicates, category spelling variants and late data."""

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.clock import DAY, HOUR, to_utc_date, floor_time, interval
from ordertide.functions.money import amount_or_zero, sum_amounts
from ordertide.functions.text import normalize_text
from ordertide.operators.joins import lookup_join
from ordertide.operators.orders import with_tumbling_window
from ordertide.operators.running import running_min, with_running_aggregates
from ordertide.schemas import KEY, WINDOW_SECONDS
from ordertide.scratch import materialize

DEFAULT_WATERMARK_DELAYS = (0, 30, 120, 600, HOUR, DAY)


def compute_duplicate_overcount(orders: DataFrame) -> DataFrame:
    """Return the keys inflated by duplicate orders, with the overcounted volume and revenue.

    The original is the first row received for an order id. Duplicates are computed as all rows
    minus the originals, so an id's rows are reduced map-side and never collected or ranked.
    """
    sort_cols = ["received_at", "event_time", "amount", "product_category"]
    originals_df = (
        orders.groupBy("order_id")
        .agg(F.min(F.struct(*sort_cols)).alias("original"))
        .select("original.*", F.lit(-1).alias("sign"))
    )
    sign, amount = F.col("sign"), F.col("amount")
    return (
        with_tumbling_window(
            orders.select(*sort_cols, F.lit(1).alias("sign")).unionByName(originals_df)
        )
        .groupBy(*KEY)
        .agg(
            F.count_if(sign > 0).alias("order_volume"),
            sum_amounts(F.when(sign > 0, amount)).alias("revenue"),
            F.sum(sign).alias("resent_orders"),
            sum_amounts(sign * amount).alias("resent_revenue"),
        )
        .filter(F.col("resent_orders") > 0)
    )


def find_spelling_variants(landed_df: DataFrame) -> DataFrame:
    """Return the categories that differ from another only in case, spaces or Unicode form.

    Each row includes its group's ``usual_spelling``: the most frequent, with ties broken by name.
    """
    spellings_df = materialize(
        landed_df.filter(F.col("product_category").isNotNull())
        .groupBy("product_category")
        .agg(F.count("*").alias("order_count"))
        .withColumn("plain", normalize_text("product_category"))
    )
    most_frequent_first = F.struct(-F.col("order_count"), "product_category")
    groups_df = spellings_df.groupBy("plain").agg(
        F.min_by("product_category", most_frequent_first).alias("usual_spelling"),
        F.count("*").cast("int").alias("spelling_count"),
    )
    return spellings_df.join(
        groups_df.filter(F.col("spelling_count") > 1), "plain"
    ).drop("plain")


def compute_watermark_losses(
    orders: DataFrame, delays: Collection[int] = DEFAULT_WATERMARK_DELAYS
) -> DataFrame:
    """Compute the dropped orders and revenue, and affected windows, per watermark delay in seconds.

    Tracking the watermark per order would require a global sort. Instead, a window closes on the
    first arrival of an order whose event time is at least the delay past the window's end, and
    drops exactly the orders that arrive later. Close times come from a table with a row per window.
    """
    exploded_delays = F.explode(F.lit(sorted(set(delays)))).alias("delay_seconds")
    buckets_df = materialize(
        with_tumbling_window(orders, math.gcd(WINDOW_SECONDS, *delays))
        .groupBy(F.col("window_start").alias("time"))
        .agg(F.min("received_at").alias("first_arrival"), F.count("*").alias("orders"))
    )
    arrivals_df = with_tumbling_window(orders).select(
        "window_start", "received_at", "amount"
    )
    losses_df = (
        lookup_join(
            arrivals_df,
            _get_window_close_times(buckets_df, exploded_delays),
            ["window_start"],
        )
        .filter(F.col("received_at") > F.col("closed_at"))
        .groupBy("delay_seconds")
        .agg(
            F.count("*").alias("dropped_orders"),
            F.sum("amount").alias("dropped_revenue"),
            F.count_distinct("window_start").alias("affected_windows"),
        )
    )
    return (
        buckets_df.agg(F.sum("orders").alias("total_orders"))
        .select(exploded_delays, "total_orders")
        .join(losses_df, "delay_seconds", "left")
        .withColumn("dropped_revenue", amount_or_zero("dropped_revenue"))
        .fillna(0, ["total_orders", "dropped_orders", "affected_windows"])
    )


def _get_window_close_times(
    buckets_df: DataFrame, exploded_delays: Column
) -> DataFrame:
    """Return ``closed_at`` for each window and delay, which is null if the window never closes.

    ``buckets_df`` has the first arrival per event-time bucket. Every deadline falls on a bucket
    boundary.
    """
    deadline = F.col("window_start") + interval(1) * (
        WINDOW_SECONDS + F.col("delay_seconds")
    )
    deadlines_df = (
        buckets_df.select(floor_time("time", WINDOW_SECONDS).alias("window_start"))
        .distinct()
        .select("window_start", exploded_delays, F.lit(False).alias("is_tick"))
        .withColumn("time", deadline)
    )
    timeline_df = with_running_aggregates(
        buckets_df.withColumn("is_tick", F.lit(True)).unionByName(
            deadlines_df, allowMissingColumns=True
        ),
        series=[],
        block=to_utc_date("time"),
        order=["time", "is_tick"],
        closed_at=running_min("first_arrival").backwards(),
    )
    return timeline_df.filter("NOT is_tick").select(
        "window_start", "delay_seconds", "closed_at"
    )
