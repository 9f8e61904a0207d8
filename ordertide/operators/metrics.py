"""Sales metrics per 30-second window.

Input orders must be complete and assigned to windows by
:func:`~ordertide.operators.orders.with_tumbling_window`. "Totals" are a key's ``revenue``,
``order_volume`` and distinct ``products``, with the products serialized as JSON.
"""

from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.clock import time_literal, utc_now
from ordertide.functions.money import average, sum_amounts
from ordertide.functions.text import products_to_json
from ordertide.operators.joins import lookup_join
from ordertide.operators.window_lists import with_window_lists
from ordertide.schemas import AVERAGE, KEY, PRODUCTS, REVENUE, VOLUME

ProductScope = Literal["category", "window"]


def sales() -> list[Column]:
    """Return aggregate expressions for order ``revenue``, including refunds, and ``order_volume``."""
    return [sum_amounts("amount").alias("revenue"), F.count("*").alias("order_volume")]


def sales_rollup_aggregates() -> list[Column]:
    """Return aggregate expressions that roll up the results of :func:`sales` into coarser groups."""
    return [
        sum_amounts("revenue").alias("revenue"),
        F.sum("order_volume").alias("order_volume"),
    ]


def collect_products() -> Column:
    """Collect a group's ``products`` as JSON. Rows must already be deduplicated by product."""
    return products_to_json(F.collect_list("product")).alias("products")


def average_order_value() -> Column:
    """Compute the average order value from the columns produced by :func:`sales`."""
    return average(F.col("revenue"), F.col("order_volume"))


def aggregate_product_totals(product_sales: DataFrame) -> DataFrame:
    """Roll up revenue and volume per key and product into totals per key."""
    return product_sales.groupBy(*KEY).agg(
        *sales_rollup_aggregates(), collect_products()
    )


def compute_window_totals(orders: DataFrame) -> DataFrame:
    """Compute totals per key.

    Orders are pre-aggregated by product, which spreads a skewed key over all tasks. The task that
    builds the key's product list then receives only one row per product.
    """
    return aggregate_product_totals(orders.groupBy(*KEY, "product").agg(*sales()))


def stamp_loaded_at(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Set ``loaded_at`` to the given time, or to the current UTC time."""
    return df.withColumn(
        "loaded_at", utc_now() if loaded_at is None else time_literal(loaded_at)
    )


def metric_rows(totals: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Project totals onto the table's seven columns. Numeric types stay wide until validation."""
    metrics = totals.select(
        *KEY,
        F.col("revenue").alias(REVENUE),
        average_order_value().alias(AVERAGE),
        F.col("order_volume").alias(VOLUME),
        F.col("products").alias(PRODUCTS),
    )
    return stamp_loaded_at(metrics, loaded_at)


def compute_metrics(
    orders: DataFrame,
    loaded_at: datetime | None = None,
    product_scope: ProductScope = "category",
) -> DataFrame:
    """Compute one unvalidated metric row per window and category that has orders.

    With ``product_scope="window"`` every row lists the products of its whole window.
    """
    if product_scope == "category":
        return metric_rows(compute_window_totals(orders), loaded_at)
    if product_scope == "window":
        totals = with_window_lists(
            compute_category_sales(orders), compute_unique_products(orders)
        )
        return metric_rows(totals, loaded_at)
    raise ValueError(f"unknown product scope: {product_scope!r}")


def recompute_keys(
    orders: DataFrame, changed_df: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Recompute unvalidated metric rows for only the keys in ``changed_df``."""
    projected_df = orders.select(*KEY, "product", "amount")
    keys = changed_df.select(*KEY).distinct()
    return compute_metrics(lookup_join(projected_df, keys, KEY, "left_semi"), loaded_at)


def compute_category_sales(orders: DataFrame) -> DataFrame:
    """Compute revenue, volume and average order value per key, skipping the costly product lists."""
    return (
        orders.groupBy(*KEY)
        .agg(*sales())
        .withColumn("avg_order_value", average_order_value())
    )


def compute_unique_products(orders: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the distinct products per window and any ``extra_keys``, as JSON and as a count."""
    group_keys = ["window_start", *extra_keys]
    distinct_products = orders.select(*group_keys, "product").distinct()
    return distinct_products.groupBy(*group_keys).agg(
        collect_products(), _row_count("product_count")
    )


def compute_continent_volume(orders: DataFrame) -> DataFrame:
    """Count orders per window and continent, for a batch or streaming DataFrame."""
    return orders.groupBy("window_start", "continent").agg(_row_count("order_volume"))


def compute_continent_breakdown(orders: DataFrame) -> DataFrame:
    """Break down each key's volume by continent. Ties for the top continent are broken by name."""
    continent_volumes = F.sort_array(
        F.collect_list(F.struct("continent", "order_volume"))
    )
    breakdown_df = (
        orders.groupBy(*KEY, "continent")
        .agg(_row_count("order_volume"))
        .groupBy(*KEY)
        .agg(
            F.sum("order_volume").cast("int").alias("order_volume"),
            continent_volumes.alias("volume_by_continent"),
            F.max("order_volume").alias("top_continent_volume"),
        )
    )
    top_continents = F.filter(
        "volume_by_continent",
        lambda entry: entry.order_volume == F.col("top_continent_volume"),
    )
    return breakdown_df.select(
        *KEY,
        "order_volume",
        "volume_by_continent",
        F.size("volume_by_continent").alias("continent_count"),
        top_continents[0].continent.alias("top_continent"),
        "top_continent_volume",
    )


def _row_count(name: str) -> Column:
    return F.count("*").cast("int").alias(name)
