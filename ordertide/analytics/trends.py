"""Hourly, daily and weekly revenue trends per category.

All trends are computed from hourly or daily totals, so the work per category scales with the length
of the history rather than with its order volume.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.analytics.rollups import daily_totals, hourly_totals
from ordertide.functions.clock import HOUR, to_utc_date
from ordertide.functions.money import safe_divide, sum_amounts

_DAYS_PER_WEEK = 7
_MAX_WEIGHT = 1e100


def week_over_week(metrics: DataFrame) -> DataFrame:
    """Compare each category's daily revenue with a week earlier, within the table's date range."""
    date_range = _date_span(metrics)
    weeks_ago = F.col("weeks_ago")
    revenue = F.col("revenue")
    prior_week_revenue = F.col("revenue_week_before")
    return (
        daily_totals(metrics)
        .withColumn("weeks_ago", F.explode(F.lit([0, 1])))
        .withColumn(
            "window_date", F.date_add("window_date", weeks_ago * _DAYS_PER_WEEK)
        )
        .filter(
            F.col("window_date").between(
                F.date_add(date_range["first"], _DAYS_PER_WEEK), date_range["last"]
            )
        )
        .groupBy("window_date", "product_category")
        .agg(
            sum_amounts(F.when(weeks_ago == 0, revenue)).alias("revenue"),
            sum_amounts(F.when(weeks_ago == 1, revenue)).alias("revenue_week_before"),
        )
        .withColumn(
            "growth",
            safe_divide(revenue - prior_week_revenue, F.abs(prior_week_revenue)),
        )
    )


def revenue_trend(metrics: DataFrame) -> DataFrame:
    """Fit a least-squares line to each category's daily revenue, treating missing days as 0.

    Deviations from the means are scaled to avoid division and computed as decimals, so a flat series
    has a slope of exactly 0 and large revenues that differ by cents lose no precision.
    """
    date_range = F.col("span")
    revenue = F.col("revenue")
    num_days = F.col("days")
    total_revenue = F.col("overall")
    doubled_day_deviation = 2 * F.datediff("window_date", date_range["first"]) - (
        num_days - 1
    )
    regression_sums = (
        daily_totals(metrics)
        .withColumn(
            "overall", F.sum(revenue).over(Window.partitionBy("product_category"))
        )
        .withColumn("span", _date_span(metrics))
        .withColumn("days", F.datediff(date_range["last"], date_range["first"]) + 1)
        .groupBy("product_category", "days", "overall")
        .agg(
            F.count("*").cast("int").alias("active_days"),
            (F.sum(doubled_day_deviation * revenue).cast("double") / 2).alias(
                "covariation"
            ),
            F.sum((num_days * revenue - total_revenue).cast("double") ** 2).alias(
                "active_squares"
            ),
        )
    )
    inactive_squares = (num_days - F.col("active_days")) * total_revenue.cast(
        "double"
    ) ** 2
    total_sum_of_squares = (F.col("active_squares") + inactive_squares) / num_days**2
    slope = safe_divide(F.col("covariation"), num_days * (num_days**2 - 1) / 12)
    return regression_sums.select(
        "product_category",
        "active_days",
        slope.alias("slope"),
        (safe_divide(total_revenue, num_days) - slope * (num_days - 1) / 2).alias(
            "intercept"
        ),
        safe_divide(slope * F.col("covariation"), total_sum_of_squares).alias(
            "r_squared"
        ),
    )


def smoothed_revenue(metrics: DataFrame, weight: float = 0.1) -> DataFrame:
    """Compute an exponential moving average of each category's hourly revenue over its full history.

    ``weight`` is the smoothing factor, and missing hours are treated as 0. The recurrence is
    unrolled into a running sum with growing weights. These would overflow on a long history, so the
    sum restarts in blocks (several months by default), and the decayed final value of each earlier
    block is added back.
    """
    if not 0 < weight < 1:
        raise ValueError(f"the weight must be between 0 and 1, not {weight}")
    decay = F.lit(1 - weight)
    block_hours = int(math.log(_MAX_WEIGHT) / -math.log(1 - weight))
    category_window = Window.partitionBy("product_category").orderBy("hour_start")
    block_window = Window.partitionBy("product_category", "block").orderBy("hour_start")

    hour, block = F.col("hour"), F.col("block")
    elapsed = F.col("hour_start") - F.first("hour_start").over(category_window)
    weighted_revenue = F.col("revenue").cast("double") * F.when(
        hour == 0, 1.0
    ).otherwise(weight)
    cumulative_decay = decay ** (hour % block_hours)
    block_end = F.when(
        F.lead(block).over(category_window) != block, F.struct(hour, "level")
    )
    preceding_frame = category_window.rowsBetween(Window.unboundedPreceding, -1)
    smoothed = F.aggregate(
        "earlier_ends",
        "level",
        lambda acc, end: acc + end.level * decay ** (hour - end.hour),
    )
    return (
        hourly_totals(metrics)
        .withColumn("hour", (elapsed.cast("long") / HOUR).cast("long"))
        .withColumn("block", F.floor(hour / block_hours))
        .withColumn(
            "level",
            F.sum(weighted_revenue / cumulative_decay).over(block_window)
            * cumulative_decay,
        )
        .withColumn("block_end", block_end)
        .withColumn("earlier_ends", F.collect_list("block_end").over(preceding_frame))
        .select(
            "product_category",
            "hour_start",
            "revenue",
            smoothed.alias("smoothed_revenue"),
        )
    )


def _date_span(metrics: DataFrame) -> Column:
    """Return the ``first`` and ``last`` date as a scalar subquery that reads only ``window_start``."""
    first_date = to_utc_date(F.min("window_start"))
    last_date = to_utc_date(F.max("window_start"))
    return metrics.agg(
        F.struct(first_date.alias("first"), last_date.alias("last"))
    ).scalar()
