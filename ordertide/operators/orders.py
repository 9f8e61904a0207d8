"""Completeness checks and window assignment for typed orders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.clock import interval
from ordertide.schemas import ORDER, WINDOW_SECONDS

LATENESS_SECONDS = 30
"""Allowed lateness after a window ends, in jobs that close windows."""


def all_not_null(columns: Sequence[str]) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def filter_complete_orders(landed_df: DataFrame) -> DataFrame:
    """Return the rows that have all six order fields, including duplicate and late orders."""
    return landed_df.filter(all_not_null(ORDER.names))


def incomplete_orders(landed_df: DataFrame) -> DataFrame:
    """Return the rows with null order fields, listing those fields in ``missing_fields``."""
    missing = F.array(*(F.when(F.col(name).isNull(), name) for name in ORDER.names))
    return landed_df.filter(~all_not_null(ORDER.names)).withColumn(
        "missing_fields", F.array_compact(missing)
    )


def with_tumbling_window(
    df: DataFrame, seconds: int = WINDOW_SECONDS, time_column: str = "event_time"
) -> DataFrame:
    """Add the ``window_start`` of each row's half-open, epoch-aligned tumbling window.

    Works on batch and streaming DataFrames. Rows with a null timestamp are dropped.
    """
    return df.withColumn(
        "window_start", F.window(time_column, f"{seconds} seconds").start
    )


def assign_order_windows(landed_df: DataFrame) -> DataFrame:
    """Filter to complete orders and assign each to its 30-second event-time window."""
    return with_tumbling_window(filter_complete_orders(landed_df))


def window_close_time(lateness_seconds: int = LATENESS_SECONDS) -> Column:
    """Return the time a row's window closes. Orders arriving at or after that time are late."""
    return F.col("window_start") + interval(WINDOW_SECONDS + lateness_seconds)
