"""Approximate aggregations using bounded-size sketches that each task builds before the shuffle."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.clock import DAY, HOUR, to_utc_date, floor_time

# 2**14 HyperLogLog registers: 16 KB at most, with a standard error of 0.8%.
_REGISTER_BITS = 14
# The rank error of a quantile is at most 1/1000 of the group size.
_QUANTILE_ACCURACY = 1_000
# The count error of a frequent-items sketch is less than this factor * rows / tracked items.
_SKETCH_ERROR_FACTOR = 3.5


def product_sketch() -> Column:
    """Aggregate products into a mergeable HLL sketch. Names are hashed so empty strings count too."""
    return F.hll_sketch_agg(F.xxhash64("product"), _REGISTER_BITS)


def product_estimate(sketch: Column | str) -> Column:
    return F.hll_sketch_estimate(sketch).alias("product_estimate")


def hourly_sketches(orders: DataFrame) -> DataFrame:
    """Compute the order count and a distinct-product ``sketch`` per hour and category."""
    hour_start = floor_time("event_time", HOUR).alias("hour_start")
    return orders.groupBy(hour_start, "product_category").agg(
        F.count("*").alias("order_volume"), product_sketch().alias("sketch")
    )


def estimate_distinct_products(sketches: DataFrame) -> DataFrame:
    """Estimate distinct products per category at the ``hour``, ``day`` and ``all`` grains."""
    hourly_estimates = sketches.select(
        F.lit("hour").alias("grain"),
        F.col("hour_start").alias("period_start"),
        "product_category",
        "order_volume",
        product_estimate("sketch"),
    )
    daily_keys = ["period_start", "product_category"]
    rollup_estimates = (
        sketches.withColumn("period_start", floor_time("hour_start", DAY))
        .groupingSets([daily_keys, ["product_category"]], *daily_keys)
        .agg(
            F.sum("order_volume").alias("order_volume"),
            product_estimate(F.hll_union_agg("sketch")),
        )
        .withColumn(
            "grain", F.when(F.col("period_start").isNull(), "all").otherwise("day")
        )
    )
    return hourly_estimates.unionByName(rollup_estimates)


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order amounts per day and category."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "amount", list(percentiles.values()), _QUANTILE_ACCURACY
    )
    return orders.groupBy(
        to_utc_date("event_time").alias("order_date"), "product_category"
    ).agg(
        F.count("*").alias("order_volume"),
        *(quantiles[index].alias(name) for index, name in enumerate(percentiles)),
    )


def frequent_products(
    orders: DataFrame, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find products with at least ``share`` of a day's orders, using one fixed-size sketch per day.

    The estimation error, as a share of the day's orders, is less than ``tolerance / 2``. A threshold
    of ``share - tolerance / 2`` therefore returns every frequent product and none below
    ``share - tolerance``.
    """
    if not 0 < tolerance < share:
        raise ValueError("the tolerance must be positive and less than the share")
    top_k = math.ceil(1 / (share - tolerance))
    max_items_tracked = max(top_k, math.ceil(2 * _SKETCH_ERROR_FACTOR / tolerance))
    return (
        orders.groupBy(to_utc_date("event_time").alias("order_date"))
        .agg(
            F.count("*").alias("day_orders"),
            F.expr(f"approx_top_k(product, {top_k}, {max_items_tracked})").alias(
                "leaders"
            ),
        )
        .select(
            "order_date",
            "day_orders",
            F.inline("leaders").alias("product", "order_estimate"),
        )
        .filter(
            F.col("order_estimate") >= F.col("day_orders") * (share - tolerance / 2)
        )
        .select("order_date", "product", "day_orders", "order_estimate")
    )
