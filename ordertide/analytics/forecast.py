"""Forecast each category's hourly order volume from its daily seasonality."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.arrays import array_sum
from ordertide.functions.clock import HOUR, interval, time_literal, in_time_range
from ordertide.functions.money import safe_divide
from ordertide.operators.profiles import HOURS_OF_DAY, compute_hourly_counts
from ordertide.scratch import materialize


@dataclass(frozen=True)
class Forecast:
    hours: DataFrame
    """Per category and hour: ``actual_orders``, ``predicted_orders`` and ``baseline_orders``."""

    def errors(self) -> DataFrame:
        """Return the mean squared error of the model and of the baseline (the raw hourly mean)."""
        actual = F.col("actual_orders")
        return self.hours.agg(
            F.avg((F.col("predicted_orders") - actual) ** 2).alias("model_error"),
            F.avg((F.col("baseline_orders") - actual) ** 2).alias("baseline_error"),
        )


def forecast_day(
    orders: DataFrame, day: date, training_days: int, prior_orders: float = 100
) -> Forecast:
    """Forecast the 24 hours of ``day`` using only the preceding ``training_days``.

    A category's mean count per hour of day is shrunk towards the global seasonality, to avoid
    overfitting to noise in small categories. The shrinkage is capped both by the weight of a prior
    of ``prior_orders`` orders and by what the category's day-to-day variance justifies.
    """
    midnight = datetime.combine(day, time())
    is_training = in_time_range(
        "event_time", midnight - timedelta(days=training_days), midnight
    )
    is_held_out = in_time_range("event_time", midnight, midnight + timedelta(days=1))
    training_df = _with_global_seasonality(
        materialize(compute_hourly_counts(orders.filter(is_training)))
    )
    actual_df = compute_hourly_counts(orders.filter(is_held_out)).selectExpr(
        "product_category", "counts actual"
    )

    hour = F.col("hour")
    category_mean = F.col("count") / training_days
    prior_mean = F.col("common")[hour] / training_days
    shrinkage = F.least(
        prior_orders / (prior_orders + F.col("order_volume")),
        _shrinkage_weight(training_days),
    )
    forecast_df = (
        training_df.withColumn("pull", shrinkage)
        .join(actual_df, "product_category", "left")
        .select("*", F.posexplode("counts").alias("hour", "count"))
        .select(
            "product_category",
            (time_literal(midnight) + interval(HOUR) * hour).alias("hour_start"),
            F.coalesce(F.col("actual")[hour], F.lit(0)).alias("actual_orders"),
            (category_mean + F.col("pull") * (prior_mean - category_mean)).alias(
                "predicted_orders"
            ),
            category_mean.alias("baseline_orders"),
        )
    )
    return Forecast(materialize(forecast_df))


def _with_global_seasonality(categories_df: DataFrame) -> DataFrame:
    """Add ``common``, a category's expected hourly counts under the global seasonality."""
    share_exprs = (f"sum(counts[{hour}]) / sum(order_volume)" for hour in HOURS_OF_DAY)
    global_shares = categories_df.selectExpr(
        f"array({', '.join(share_exprs)})"
    ).scalar()
    return categories_df.withColumn("shares", global_shares).withColumn(
        "common", F.transform("shares", lambda share: share * F.col("order_volume"))
    )


def _shrinkage_weight(training_days: int) -> Column:
    """Return the share of a category's deviation from global seasonality that noise can explain.

    This is the James-Stein weight: the variance of its counts divided by their squared deviation.
    """
    sum_squared_counts = array_sum(
        F.transform("counts", lambda count: count**2), "double"
    )
    variance = safe_divide(
        F.col("squares") * training_days - sum_squared_counts, F.lit(training_days - 1)
    )
    squared_diffs = F.zip_with(
        "counts", "common", lambda count, expected: (count - expected) ** 2
    )
    return safe_divide(F.abs(variance), array_sum(squared_diffs, "double"))
