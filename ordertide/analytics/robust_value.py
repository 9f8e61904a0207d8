"""Estimate each category's typical order value by iterative sigma clipping.

Orders are scanned once to build a histogram by category and amount. A category's retained amounts
always form a range, so each pass joins the histogram to one range per category, aggregates the
amounts inside it and narrows the range. Sums use integer cents, so an amount exactly on a bound is
retained regardless of summation order.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.operators.joins import broadcast_join, fits_broadcast, salted_join
from ordertide.scratch import materialize, release


def compute_clipped_order_stats(
    orders: DataFrame, deviations: int = 3, passes: int = 10
) -> DataFrame:
    """Return the mean and standard deviation of the amounts left after ``passes`` clipping passes.

    Each pass permanently drops amounts more than ``deviations`` population standard deviations from
    the mean of the retained amounts. A category with no outliers has converged and is skipped in
    later passes.
    """
    if deviations < 1:
        raise ValueError(
            "less than one deviation could discard all of a category's amounts"
        )
    histogram = materialize(
        orders.groupBy("product_category", "amount")
        .count()
        .selectExpr(
            "product_category", "count", "CAST(amount * 100 AS BIGINT) AS cents"
        )
    )
    initial_moments_df = moments_df = materialize(_moments(histogram))
    # Ranges are smaller than the moments they derive from, so one size check covers all passes.
    join_fn = broadcast_join if fits_broadcast(initial_moments_df) else salted_join
    converged_dfs = []
    for _ in range(passes):
        bounds_df = _with_clip_bounds(moments_df, deviations)
        has_converged = (F.col("least") <= F.col("lowest")) & (
            F.col("highest") <= F.col("most")
        )
        ranges_df = bounds_df.filter(~has_converged).select(
            "product_category",
            F.greatest("lowest", "least").alias("lowest"),
            F.least("highest", "most").alias("highest"),
        )
        if ranges_df.isEmpty():
            break
        converged_dfs.append(
            bounds_df.filter(has_converged).select(*moments_df.columns)
        )
        joined_df = join_fn(histogram, ranges_df, ["product_category"])
        moments_df = materialize(
            _moments(joined_df.filter("cents BETWEEN lowest AND highest"))
        )
    release(histogram)
    moments_df = reduce(DataFrame.union, converged_dfs, moments_df)

    volumes_df = initial_moments_df.selectExpr("product_category", "n AS order_volume")
    return volumes_df.join(moments_df, "product_category").selectExpr(
        "product_category",
        "order_volume",
        "n AS kept_orders",
        "(center + mean_offset) / 100 AS mean_amount",
        "deviation / 100 AS stddev_amount",
    )


def _moments(histogram: DataFrame) -> DataFrame:
    """Compute each category's amount range, count ``n`` and moments about ``center``.

    ``center`` is the floor of the mean. ``excess`` is the exact sum of offsets from it and
    ``squares`` the exact sum of squared offsets; ``mean_offset`` and ``deviation`` are doubles.
    """
    return (
        histogram.groupBy("product_category")
        .agg(
            F.expr("min(cents) AS lowest"),
            F.expr("max(cents) AS highest"),
            F.expr("sum(count) AS n"),
            F.expr("sum(CAST(cents AS DECIMAL(12, 0)) * count) AS total"),
            F.expr(
                "sum(CAST(cents AS DECIMAL(12, 0)) * count * cents) AS total_squares"
            ),
        )
        .selectExpr(
            "*",
            "pmod(total, n) AS excess",
            "(total - excess) div n AS center",
            "total_squares - center * (total + excess) AS squares",
            "double(excess) / n AS mean_offset",
            "sqrt(double(squares) / n - mean_offset * mean_offset) AS deviation",
        )
    )


def _with_clip_bounds(moments_df: DataFrame, deviations: int) -> DataFrame:
    """Add ``least`` and ``most``, the inclusive bounds on amounts retained in the next pass.

    Floating-point arithmetic locates each bound to within a cent. The last cent is decided by the
    exact test ``(offset - mean_offset)^2 <= deviations^2 * variance``, rearranged to use integers.
    """
    deviations_squared = deviations**2

    def within_bounds_sql(offset: str) -> str:
        mean_shift = f"({deviations_squared + 1} * excess * excess + n - 1) div n"
        return f"{offset} * ({offset} * n - 2 * excess) + {mean_shift} <= {deviations_squared} * squares"

    return moments_df.selectExpr(
        "*",
        f"CAST(mean_offset - {deviations} * deviation AS DECIMAL(18, 0)) AS below",
        f"CAST(mean_offset + {deviations} * deviation AS DECIMAL(18, 0)) AS above",
    ).selectExpr(
        "*",
        f"center + bigint(below) + if({within_bounds_sql('below')}, 0, 1) AS least",
        f"center + bigint(above) - if({within_bounds_sql('above')}, 0, 1) AS most",
    )
