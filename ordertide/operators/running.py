"""Order-dependent calculations over series that are too large for one task.

A window partitioned only by series sorts each entire series in one task. These functions split
each series into blocks, such as hours or offset ranges, and process the blocks in parallel.
Only one summary row per block goes through a window over the whole series.

Block values must be non-decreasing in sort order, and series and order columns must not be null.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Running:
    """A cumulative aggregate from the first row of a series through the current row."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    includes_current: bool = True
    descending: bool = False

    def before(self) -> "Running":
        """Return a copy of this aggregate that excludes the current row."""
        return replace(self, includes_current=False)

    def backwards(self) -> "Running":
        """Return a copy of this aggregate that accumulates in descending order."""
        return replace(self, descending=True)


def running_sum(value: Column | str) -> Running:
    return Running(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def running_min(value: Column | str) -> Running:
    return Running(value, F.min, F.least)


def running_max(value: Column | str) -> Running:
    """Define a running maximum. For the latest value, pass a struct with the order column first."""
    return Running(value, F.max, F.greatest)


def with_running_aggregates(
    df: DataFrame,
    series: Sequence[str],
    block: Column,
    order: Sequence[str],
    **aggregates: Running
) -> DataFrame:
    """Add one column per running aggregate in ``aggregates``. Null values are ignored."""
    blocked_df = df.withColumn("_block", block)
    partition_cols = [*series, "_block"]
    block_summaries = blocked_df.groupBy(*partition_cols).agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items())
    )
    prior_block_aggs = (
        spec.aggregate(name)
        .over(_build_window_spec(series, ["_block"], spec.before()))
        .alias(name)
        for name, spec in aggregates.items()
    )
    within_block_aggs = (
        spec.aggregate(spec.value)
        .over(_build_window_spec(partition_cols, order, spec))
        .alias(name)
        for name, spec in aggregates.items()
    )
    combined_aggs = (
        spec.combine(F.col("_inside")[name], F.col("_carried")[name]).alias(name)
        for name, spec in aggregates.items()
    )
    return (
        blocked_df.withColumn("_inside", F.struct(*within_block_aggs))
        .join(
            block_summaries.select(
                *partition_cols, F.struct(*prior_block_aggs).alias("_carried")
            ),
            partition_cols,
        )
        .select(*df.columns, *combined_aggs)
    )


def pair_consecutive_items(
    df: DataFrame, series: Sequence[str], block: Column, item: Column
) -> DataFrame:
    """Return each pair of consecutive items in a series as ``before`` and ``after``.

    Items are sorted by value. To include extra columns, pass a struct with the sort key first.
    """
    items = df.select(*series, block.alias("_block"), item.alias("after"))
    within_block_pairs = items.withColumn(
        "before",
        F.lag("after").over(Window.partitionBy(*series, "_block").orderBy("after")),
    )
    cross_block_pairs = (
        items.groupBy(*series, "_block")
        .agg(F.min("after").alias("after"), F.max("after").alias("_last"))
        .withColumn(
            "before", F.lag("_last").over(Window.partitionBy(*series).orderBy("_block"))
        )
    )
    pair_cols = [*series, "before", "after"]
    return (
        within_block_pairs.select(*pair_cols)
        .union(cross_block_pairs.select(*pair_cols))
        .filter(F.col("before").isNotNull())
    )


def _build_window_spec(
    partition_cols: Sequence[str], order: Sequence[str], spec: Running
) -> WindowSpec:
    direction = F.desc if spec.descending else F.asc
    frame_end = Window.currentRow if spec.includes_current else -1
    window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
