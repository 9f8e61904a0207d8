"""Order counts for each 30-second window of a period, computed in a single aggregate.

Spark can't feed updated windows into a second streaming aggregate or a window function. With all of
an hour's counts in one state row, results that span windows need neither.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordertide.functions.clock import interval
from ordertide.schemas import WINDOW_SECONDS


def slot_index(period_start: str) -> Column:
    """Return the zero-based index of a row's window within a period."""
    elapsed = F.col("window_start") - F.col(period_start)
    return (elapsed.cast("long") / WINDOW_SECONDS).cast("int")


def slot_start(period_start: str, slot: Column) -> Column:
    """Return the start time of a slot's window. This is the inverse of :func:`slot_index`."""
    return F.col(period_start) + interval(WINDOW_SECONDS) * slot


def counts_by_slot(slot: Column, max_slots: int) -> Column:
    """Aggregate rows into an array with each non-empty ``slot`` and its exact ``orders`` count.

    Spark's frequent-items sketch is exact until it reaches capacity, which this one never does.
    """
    counts = F.call_function(
        "approx_top_k", slot, F.lit(max_slots), F.lit(2 * max_slots)
    )
    return counts.cast("array<struct<slot: int, orders: bigint>>")
