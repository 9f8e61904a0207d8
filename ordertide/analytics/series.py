"""Per-category time series built from the stored metrics."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.clock import (
    MICROS_PER_SECOND,
    as_utc,
    ceil_datetime,
    to_utc_date,
    epoch_micros,
    floor_time,
    interval,
    time_literal,
    in_time_range,
)
from ordertide.functions.money import amount_or_zero
from ordertide.schemas import AVERAGE, KEY, REVENUE, TOTAL, VOLUME, WINDOW_SECONDS

_TRAILING_SECONDS = 300


def fill_missing_windows(
    metrics: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Zero-fill missing windows in ``[start, end)`` for each category with a row in that range.

    The average is forward-filled, including from rows before the range. Rows that are not aligned
    to a window boundary are ignored.
    """
    first_window = ceil_datetime(start, WINDOW_SECONDS)
    window_count = -((first_window - as_utc(end)) // timedelta(seconds=WINDOW_SECONDS))
    in_range = in_time_range("window_start", start, end)
    aligned_metrics = metrics.filter(
        F.col("window_start") == floor_time("window_start", WINDOW_SECONDS)
    )

    active_categories = (
        aligned_metrics.filter(in_time_range("window_start", None, end))
        .groupBy("product_category")
        .agg(
            F.bool_or(in_range).alias("is_active"),
            F.max_by(AVERAGE, F.when(~in_range, F.col("window_start"))).alias(
                "opening_average"
            ),
        )
        .filter("is_active")
    )
    time_spine = active_categories.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.lit(window_count - 1)))
    ).withColumn(
        "window_start",
        time_literal(first_window) + interval(WINDOW_SECONDS) * F.col("step"),
    )

    running_window = Window.partitionBy("product_category").orderBy("window_start")
    last_average = F.coalesce(
        F.last(AVERAGE, ignorenulls=True).over(running_window), "opening_average"
    )
    return time_spine.join(aligned_metrics.filter(in_range), list(KEY), "left").select(
        *KEY,
        F.coalesce(REVENUE, F.lit(0)).alias("revenue"),
        F.coalesce(VOLUME, F.lit(0)).alias("order_volume"),
        F.col(VOLUME).isNull().alias("is_filled"),
        last_average.alias("last_avg_order_value"),
    )


def compute_rolling_revenue(metrics: DataFrame) -> DataFrame:
    """Compute trailing five-minute revenue, day-to-date revenue and the change from 30 s earlier.

    Rows are partitioned by category and day. The last five minutes of each day are duplicated into
    the next day's partition so that trailing sums cross midnight. Each trailing sum is the
    difference of two running sums, because Spark would recompute a sliding frame for every row.
    """
    start = F.col("window_start")
    revenue = F.col(REVENUE)
    partition_days = F.array_distinct(
        F.array(to_utc_date(start), to_utc_date(start + interval(_TRAILING_SECONDS)))
    )
    is_same_day = F.col("day") == to_utc_date(start)

    running_window = Window.partitionBy("product_category", "day").orderBy("micros")
    expired_frame = running_window.rangeBetween(
        Window.unboundedPreceding, -_TRAILING_SECONDS * MICROS_PER_SECOND
    )
    trailing_revenue = F.sum(revenue).over(running_window) - amount_or_zero(
        F.sum(revenue).over(expired_frame)
    )
    lag_frame = running_window.rangeBetween(
        -WINDOW_SECONDS * MICROS_PER_SECOND, -WINDOW_SECONDS * MICROS_PER_SECOND
    )
    previous_revenue = F.coalesce(F.max(revenue).over(lag_frame), F.lit(0))
    return (
        metrics.withColumns(
            {"micros": epoch_micros(start), "day": F.explode(partition_days)}
        )
        .select(
            *KEY,
            revenue.alias("revenue"),
            trailing_revenue.cast(TOTAL).alias("revenue_5_minutes"),
            F.sum(F.when(is_same_day, revenue))
            .over(running_window)
            .cast(TOTAL)
            .alias("revenue_day_to_date"),
            (revenue - previous_revenue).alias("revenue_change"),
            is_same_day.alias("is_own"),
        )
        .filter("is_own")
        .drop("is_own")
    )
