"""Order counts by category and hour of day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.clock import to_utc_date

HOURS_OF_DAY = range(24)


def compute_hourly_counts(orders: DataFrame) -> DataFrame:
    """Compute each category's ``order_volume`` and its order ``counts`` by hour of day.

    ``squares`` is the sum of squared counts per date and hour, used to measure day-to-day variance.
    """
    count_exprs = (f"sum(if(hour = {hour}, count, 0))" for hour in HOURS_OF_DAY)
    return (
        orders.groupBy(
            "product_category",
            to_utc_date("event_time"),
            F.hour("event_time").alias("hour"),
        )
        .count()
        .groupBy("product_category")
        .agg(
            F.sum("count").alias("order_volume"),
            F.expr(f"array({', '.join(count_exprs)})").alias("counts"),
            F.sum(F.col("count") ** 2).alias("squares"),
        )
    )
