"""Normalize and impute the categories of landed orders before aggregation."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.analytics.categorize import categorize_products
from ordertide.analytics.order_quality import find_spelling_variants
from ordertide.operators.joins import lookup_join
from ordertide.operators.orders import filter_complete_orders


def normalize_category_spellings(landed_orders: DataFrame) -> DataFrame:
    """Replace each spelling variant of a category with its most frequent spelling."""
    canonical_spellings = find_spelling_variants(landed_orders).select(
        "product_category", "usual_spelling"
    )
    return (
        lookup_join(landed_orders, canonical_spellings, ["product_category"], "left")
        .withColumn(
            "product_category", F.coalesce("usual_spelling", "product_category")
        )
        .select(*landed_orders.columns)
    )


def impute_missing_categories(landed_orders: DataFrame) -> DataFrame:
    """Return the orders missing only a category, with one predicted from all other orders."""
    predictions = categorize_products(
        landed_orders, train_before=datetime.max
    ).predictions
    uncategorized = landed_orders.filter(F.col("product_category").isNull())
    return filter_complete_orders(
        lookup_join(uncategorized, predictions, ["product"])
        .withColumn("product_category", F.col("predicted_category"))
        .select(*landed_orders.columns)
    )
