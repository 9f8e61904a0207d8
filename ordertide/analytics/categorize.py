"""Predict categories from product names, for new products and orders without a category.

The model is a decision list. A feature (the ``clue`` column) is a word in the name, or the first
word paired with another, which distinguishes one brand's kettles from kettles in general. Training
stores each feature's most likely category with a confidence, and prediction uses a product's
highest-confidence feature. With one rule per feature, prediction is an equi-join and needs no cross
join of products and categories.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.clock import in_time_range
from ordertide.functions.money import safe_divide
from ordertide.operators.joins import lookup_join
from ordertide.scratch import materialize

# Added to a feature's total count, so that rare features get lower confidence than frequent ones.
_CONFIDENCE_SMOOTHING = 0.1


@dataclass(frozen=True)
class Categorization:
    predictions: DataFrame
    """One row per product to classify, with ``is_new`` and ``predicted_category``."""
    held_out: DataFrame
    """The test ``orders`` count per product and recorded category, held out from training."""

    def accuracy(self) -> DataFrame:
        """Return the accuracy on test orders, both overall and for new products only."""
        order_count = F.col("orders")
        is_new = F.col("is_new")
        is_correct = F.col("predicted_category").eqNullSafe(F.col("product_category"))
        correct_count = F.when(is_correct, order_count).otherwise(0)
        return self.held_out.join(self.predictions, "product").agg(
            safe_divide(F.sum(correct_count), F.sum(order_count)).alias("accuracy"),
            safe_divide(
                F.sum(F.when(is_new, correct_count)), F.sum(F.when(is_new, order_count))
            ).alias("new_product_accuracy"),
        )


def categorize_products(landed_df: DataFrame, train_before: datetime) -> Categorization:
    """Predict a category for each product that lacks one or was received from ``train_before`` on.

    A known product gets its most frequent category in the training data. A new product is
    classified by the features of its name, falling back to the largest category if no rule matches.
    """
    has_category = F.col("product_category").isNotNull()
    is_training = (
        has_category & in_time_range("received_at", None, train_before)
    ).alias("trains")
    counts_df = materialize(
        landed_df.filter(F.col("product").isNotNull())
        .groupBy("product", "product_category", is_training)
        .agg(F.count("*").alias("orders"))
    )
    training_df = counts_df.filter("trains")
    inference_df = counts_df.filter("NOT trains")
    products_df = materialize(
        counts_df.groupBy("product").agg(
            _top_category(F.when(F.col("trains"), F.col("orders"))).alias(
                "product_category"
            ),
            F.bool_or(~F.col("trains")).alias("to_file"),
        )
    )
    labeled_df = products_df.filter(has_category)
    rule_predictions_df = _apply_rules(
        products_df.filter(~has_category), _learn_rules(labeled_df)
    )
    category_counts_df = training_df.groupBy("product_category").agg(
        F.sum("orders").alias("orders")
    )
    largest_category = category_counts_df.agg(_top_category(F.col("orders"))).scalar()
    predictions_df = (
        products_df.filter("to_file")
        .join(rule_predictions_df, "product", "left")
        .select(
            "product",
            (~has_category).alias("is_new"),
            F.coalesce("product_category", "guess", largest_category).alias(
                "predicted_category"
            ),
        )
    )
    return Categorization(
        materialize(predictions_df), inference_df.filter(has_category).drop("trains")
    )


def _top_category(score: Column) -> Column:
    """Aggregate to the category with the highest non-null score, breaking ties by name."""
    sort_key = F.when(score.isNotNull(), F.struct(-score, "product_category"))
    return F.min_by("product_category", sort_key)


def _with_features(products_df: DataFrame) -> DataFrame:
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("product"), F.lit(r"[\p{L}\p{M}]+"), 0)
    )
    first_word = F.get("words", 0)
    word_pairs = F.transform(
        F.array_remove("words", first_word),
        lambda word: F.concat_ws(" ", first_word, word),
    )
    features = F.concat("words", word_pairs)
    return (
        products_df.withColumn("words", words)
        .withColumn("clue", F.explode(features))
        .drop("words")
    )


def _learn_rules(labeled_df: DataFrame) -> DataFrame:
    """Learn one rule per feature, counting each product once so best sellers don't dominate."""
    product_count = F.col("count")
    return (
        _with_features(labeled_df)
        .groupBy("clue", "product_category")
        .count()
        .groupBy("clue")
        .agg(
            _top_category(product_count).alias("product_category"),
            (
                F.max(product_count) / (F.sum(product_count) + _CONFIDENCE_SMOOTHING)
            ).alias("confidence"),
        )
    )


def _apply_rules(products_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    matches_df = lookup_join(
        _with_features(products_df.select("product")), rules_df, ["clue"]
    )
    return matches_df.groupBy("product").agg(
        _top_category(F.col("confidence")).alias("guess")
    )
