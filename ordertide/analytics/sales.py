"""Sales reports by day, category, continent and product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.clock import to_utc_date
from ordertide.functions.money import safe_divide
from ordertide.functions.text import parse_product_list
from ordertide.operators.metrics import (
    average_order_value,
    sales,
    sales_rollup_aggregates,
)
from ordertide.operators.ranking import top_n_by_revenue
from ordertide.schemas import AMOUNT, KEY, PRODUCTS, REVENUE

_DIMENSIONS = ("order_date", "product_category", "continent")
_ORDERS_PER_TASK = 250_000


def build_sales_cube(orders: DataFrame) -> DataFrame:
    """Build a cube of the four sales metrics by day, category and continent; null means "all".

    Orders are pre-aggregated by product to reduce skew, then repartitioned by product, with a
    partition count that scales with the order count. Each task computes all grouping sets for its
    own products, so distinct product counts are additive and the 8x exploded rows are never shuffled.
    """
    min_partitions = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(min_partitions, orders.count() // _ORDERS_PER_TASK + 1)
    grouping_masks = F.sequence(F.lit(0), F.lit(2 ** len(_DIMENSIONS) - 1))
    masked_dimensions = {
        name: F.when(F.getbit("subset", F.lit(bit)) == 1, F.col(name))
        for bit, name in enumerate(_DIMENSIONS)
    }
    return (
        orders.withColumn("order_date", to_utc_date("event_time"))
        .groupBy(*_DIMENSIONS, "product")
        .agg(*sales())
        .repartition(num_partitions, "product")
        .withColumn("subset", F.explode(grouping_masks))
        .withColumns(masked_dimensions)
        .groupBy("subset", *_DIMENSIONS, "product")
        .agg(*sales_rollup_aggregates())
        .groupBy("subset", *_DIMENSIONS)
        .agg(*sales_rollup_aggregates(), F.count("product").alias("product_count"))
        .select(
            *_DIMENSIONS,
            "revenue",
            "order_volume",
            average_order_value().cast(AMOUNT).alias("avg_order_value"),
            "product_count",
        )
    )


def top_products(orders: DataFrame, count: int = 5) -> DataFrame:
    """Return the top products by revenue for each day and category."""
    group_cols = ["order_date", "product_category"]
    product_sales = (
        orders.withColumn("order_date", to_utc_date("event_time"))
        .groupBy(*group_cols, "product")
        .agg(*sales())
    )
    return top_n_by_revenue(product_sales, group_cols, "product", count).select(
        *group_cols, "place", "product", "revenue", "order_volume"
    )


def top_categories(metrics: DataFrame, count: int = 3) -> DataFrame:
    """Return the top categories by revenue for each stored window, with their revenue share."""
    category_revenue = metrics.select(*KEY, F.col(REVENUE).alias("revenue"))
    window_totals = category_revenue.groupBy("window_start").agg(
        F.sum("revenue").alias("window_revenue")
    )
    share = F.when(
        F.col("window_revenue") > 0,
        safe_divide(F.col("revenue"), F.col("window_revenue")),
    )
    return (
        top_n_by_revenue(category_revenue, ["window_start"], "product_category", count)
        .join(window_totals, "window_start")
        .withColumn("revenue_share", share)
        .select("window_start", "place", "product_category", "revenue", "revenue_share")
    )


def build_product_index(metrics: DataFrame) -> DataFrame:
    """Summarize the windows and categories each product appears in, using the stored product lists."""
    exploded = metrics.select(
        *KEY, F.explode(parse_product_list(PRODUCTS)).alias("product")
    )
    return exploded.groupBy("product").agg(
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
        F.count_distinct("window_start").alias("window_count"),
        F.count_distinct("product_category").alias("category_count"),
    )
