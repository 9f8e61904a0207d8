"""Metrics table queries: category, time and key filters, as-of joins and range totals."""

from collections.abc import Collection
from datetime import datetime
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    epoch_micros,
    floor_time,
    in_time_range,
)
from ordertide.functions.money import sum_amounts
from ordertide.operators.joins import lookup_join
from ordertide.operators.metrics import average_order_value
from ordertide.operators.orders import all_not_null
from ordertide.operators.running import (
    running_max,
    running_sum,
    with_running_aggregates,
)
from ordertide.schemas import AVERAGE, KEY, REVENUE, VOLUME, WINDOW_SECONDS

_UNBOUNDED_MICROS = 2**62
_BLOCK_BITS = 32  # 2**32 microseconds is about 72 minutes.
_MAX_RANGES = 64


def filter_by_category(metrics: DataFrame, categories: Collection[str]) -> DataFrame:
    """Return the full time series for the given categories, matched exactly."""
    return metrics.filter(F.col("product_category").isin(list(categories)))


def filter_by_time_range(
    metrics: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return the rows whose window starts in ``[start, end)``."""
    return metrics.filter(in_time_range("window_start", start, end))


def filter_by_keys(metrics: DataFrame, keys: DataFrame) -> DataFrame:
    """Return each row matching ``keys`` once. Keys are deduplicated before the join to avoid skew."""
    return metrics.join(_distinct_keys(keys), list(KEY), "left_semi")


def build_time_pruning_filter(
    df: DataFrame, micros: Column, seconds: int = WINDOW_SECONDS
) -> Column:
    """Build a predicate on epoch ``micros`` covering every period in which a window of ``df`` starts.

    The predicate uses a bounded number of ranges that skip the largest gaps between those periods,
    so an outlier dated 1970 adds one short range instead of forcing a full history scan.
    """
    period = epoch_micros(floor_time("window_start", seconds))
    starts = df.select("window_start").dropna()
    by_hour = starts.groupBy(floor_time("window_start", HOUR).alias("hour"))
    spans = sorted(by_hour.agg(F.min(period), F.max(period)).drop("hour").collect())
    if not spans:
        return F.lit(False)
    gaps = ((end, start) for (_, end), (start, _) in pairwise(spans))
    largest_gaps = sorted(
        nlargest(_MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [
        spans[0][0],
        *(bound for gap in largest_gaps for bound in gap),
        spans[-1][1],
    ]
    ranges = zip(bounds[::2], bounds[1::2])
    return reduce(
        or_, (micros.between(a, b + seconds * MICROS_PER_SECOND - 1) for a, b in ranges)
    )


def as_of(metrics: DataFrame, lookups: DataFrame) -> DataFrame:
    """Match each lookup to its category's latest row at or before its time, or nulls if none exists.

    Lookup timestamps are unioned with the stored rows, sorted and forward-filled, which avoids
    joining each lookup to its category's full history.
    """
    match = F.struct(
        F.col("window_start").alias("matched_window_start"),
        F.col(REVENUE).alias("revenue"),
        F.col(AVERAGE).alias("avg_order_value"),
        F.col(VOLUME).alias("order_volume"),
    )
    timeline = metrics.select(
        *KEY, F.lit(False).alias("asked"), match.alias("stored")
    ).unionByName(
        _distinct_keys(lookups).withColumn("asked", F.lit(True)),
        allowMissingColumns=True,
    )
    filled_df = with_running_aggregates(
        timeline,
        series=["product_category"],
        block=floor_time("window_start", HOUR),
        order=["window_start", "asked"],
        latest=running_max("stored"),
    )
    joined_df = lookup_join(
        lookups, filled_df.filter("asked").select(*KEY, "latest"), KEY, "left"
    )
    return joined_df.select("lookup_id", "latest.*")


def compute_range_totals(metrics: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute row count, revenue, volume and average order value per requested category and range.

    A null category matches all categories and a null bound is unbounded. Each result is the
    difference of two running totals, so the cost grows with rows plus requests, not their product.
    """
    start = F.coalesce(epoch_micros("range_start"), F.lit(-_UNBOUNDED_MICROS))
    end = F.greatest(
        start, F.coalesce(epoch_micros("range_end"), F.lit(_UNBOUNDED_MICROS))
    )
    bounds = requests.select(
        "request_id",
        _scope_key(F.col("product_category")),
        F.stack(F.lit(2), start, F.lit(-1), end, F.lit(1)).alias("micros", "sign"),
    )
    cumulative_totals = _cumulative_totals_before(
        metrics, bounds.select("scope", "micros").distinct()
    )
    sign = F.col("sign")
    return (
        lookup_join(bounds, cumulative_totals, ["scope", "micros"])
        .groupBy("request_id")
        .agg(
            F.sum(sign * F.col("rows_before")).alias("row_count"),
            sum_amounts(sign * F.col("revenue_before")).alias("revenue"),
            F.sum(sign * F.col("volume_before")).alias("order_volume"),
        )
        .withColumn("avg_order_value", average_order_value())
    )


def _distinct_keys(keys: DataFrame) -> DataFrame:
    return keys.filter(all_not_null(KEY)).select(*KEY).distinct()


def _scope_key(category: Column) -> Column:
    """Build a non-null series key: one per category, and one for the all-categories rollup."""
    return F.coalesce(F.concat(F.lit("category "), category), F.lit("all")).alias(
        "scope"
    )


def _cumulative_totals_before(metrics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Sum all strictly earlier rows for each ``scope`` and ``micros`` in ``cutoffs``."""
    window_totals = (
        metrics.groupingSets([KEY, ["window_start"]], *KEY)
        .agg(
            F.count("*").alias("rows"),
            sum_amounts(REVENUE).alias("revenue"),
            F.sum(VOLUME).alias("n"),
        )
        .select(
            _scope_key(F.col("product_category")),
            epoch_micros("window_start").alias("micros"),
            "rows",
            "revenue",
            F.col("n").alias("volume"),
        )
    )
    marker_rows = cutoffs.withColumns(
        {name: F.lit(0) for name in ("rows", "revenue", "volume")}
    )
    running_totals = with_running_aggregates(
        window_totals.unionByName(marker_rows),
        series=["scope"],
        block=F.shiftright("micros", _BLOCK_BITS),
        order=["micros", "rows"],
        rows_before=running_sum("rows"),
        revenue_before=running_sum("revenue"),
        volume_before=running_sum("volume"),
    )
    return running_totals.filter(F.col("rows") == 0).drop("rows", "revenue", "volume")
