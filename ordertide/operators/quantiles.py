"""Exact percentiles of groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.operators.joins import lookup_join

_BIN_BITS = 20


def exact_percentiles(
    df: DataFrame, by: Sequence[str], value_column: str, **percents: int
) -> DataFrame:
    """Return each group's integer ``value_column`` at one-based rank ``ceil(percent / 100 * n)``.

    Spark's exact percentiles collect a group's values in one task's memory. Here a histogram first
    finds the bin containing each rank, and only that bin's distinct values, about a million at
    most, are then sorted. Nulls are ignored, and a group without values produces no row.
    """
    binned_df = df.filter(F.col(value_column).isNotNull()).select(
        *by, value_column, F.shiftright(value_column, _BIN_BITS).alias("bin")
    )
    bin_window = Window.partitionBy(*by, "percent").orderBy(value_column)
    candidates = (
        lookup_join(
            binned_df,
            _find_target_bins(binned_df, by, set(percents.values())),
            [*by, "bin"],
        )
        .groupBy(*by, "percent", "position", value_column)
        .count()
        .withColumn("through", F.sum("count").over(bin_window))
        .filter(F.col("through") >= F.col("position"))
    )
    return candidates.groupBy(*by).agg(
        *(
            F.min(F.when(F.col("percent") == percent, F.col(value_column))).alias(name)
            for name, percent in percents.items()
        )
    )


def _find_target_bins(
    binned_df: DataFrame, by: Sequence[str], percents: set[int]
) -> DataFrame:
    """Find the ``bin`` containing each group's percentiles, and their ``position`` within it."""
    group_window = Window.partitionBy(*by)
    bin_size = F.col("count")
    return (
        binned_df.groupBy(*by, "bin")
        .count()
        .withColumn(
            "below", F.sum(bin_size).over(group_window.orderBy("bin")) - bin_size
        )
        .withColumn("group_size", F.sum(bin_size).over(group_window))
        .withColumn("percent", F.explode(F.lit(sorted(percents))))
        .withColumn(
            "position",
            F.expr("greatest(1, (percent * group_size + 99) div 100) - below"),
        )
        .filter(F.col("position").between(1, bin_size))
        .select(*by, "bin", "percent", "position")
    )
