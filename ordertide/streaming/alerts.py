"""Streaming alerts for anomalous order activity. Late orders can add, update or retract alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.analytics.activity import (
    SpikeRule,
    merge_activity_spans,
    find_spike_candidates,
    find_inactive_categories,
    find_inactivity_gaps,
    get_period_spans,
    gaps_to_activity_spans,
)
from ordertide.functions.clock import HOUR, epoch_micros, from_epoch_micros
from ordertide.operators.joins import lookup_join
from ordertide.operators.orders import filter_complete_orders, assign_order_windows
from ordertide.schemas import KEY, LONG, TEXT, TIME, columns
from ordertide.scratch import cached, materialize, releasing
from ordertide.sources.layout import Layout
from ordertide.sources.table import BatchId, DailyTable
from ordertide.streaming.runner import Job, Run

_CATEGORY = "product_category"
_EXTENTS_LAYOUT = Layout(
    columns(
        product_category=TEXT, first_order=TIME, last_order=TIME, longest_micros=LONG
    ),
    time_column="last_order",
)
_SILENCES_LAYOUT = Layout.keyed(
    columns(product_category=TEXT, silent_from=TIME, silent_until=TIME),
    ("silent_from", "product_category"),
)


def stream_volume_spikes(
    landed: DataFrame, table_folder: str, run: Run, rule: SpikeRule = SpikeRule()
) -> Job:
    """Maintain a table of windows where a category's order volume spikes above prior windows."""
    candidates = find_spike_candidates(assign_order_windows(landed), rule)
    alerts = DailyTable(
        landed.sparkSession, table_folder, Layout.keyed(candidates.schema, KEY)
    )
    is_spike = rule.holds()

    def write_batch(batch_df: DataFrame, _: BatchId) -> None:
        with cached(batch_df):
            alerts.upsert(batch_df.filter(is_spike), removed=batch_df.filter(~is_spike))

    return Job(run, alerts.read).start("volumes", candidates, write_batch)


def stream_silences(
    landed: DataFrame, table_folder: str, run: Run, seconds: int = HOUR
) -> Job:
    """Maintain a table of gaps of at least ``seconds`` in which a category had no orders.

    The state is one row per category: its first and last order times and its longest gap. Each
    batch updates that state and recomputes only the stored gaps its late orders may fall into.
    """
    spark = landed.sparkSession
    extents = run.state_table(spark, "extents", _EXTENTS_LAYOUT)
    table = DailyTable(spark, table_folder, _SILENCES_LAYOUT)

    def write_batch(batch_df: DataFrame, batch: BatchId) -> None:
        if extents.has_applied(batch):
            return
        with releasing():
            old_extents = extents.read()
            periods = materialize(get_period_spans(batch_df, seconds))
            affected = materialize(_find_affected_extents(old_extents, periods))
            stale_gaps = materialize(_read_overlapping_silences(table, affected))
            spans = materialize(
                merge_activity_spans(
                    periods.union(gaps_to_activity_spans(stale_gaps, affected)), seconds
                )
            )
            new_extents = materialize(_merge_extents(old_extents, spans))

            old_gaps = stale_gaps.union(find_inactive_categories(old_extents, seconds))
            new_gaps = materialize(
                find_inactivity_gaps(spans).union(
                    find_inactive_categories(new_extents, seconds)
                )
            )
            removed_gaps = old_gaps.join(
                new_gaps, list(_SILENCES_LAYOUT.key), "left_anti"
            )
            table.upsert(new_gaps.subtract(old_gaps), removed=removed_gaps)
            extents.overwrite(new_extents, batch)

    order_times = filter_complete_orders(landed).select(_CATEGORY, "event_time")
    return Job(run, table.read).start("orders", order_times, write_batch)


def _find_affected_extents(extents: DataFrame, periods: DataFrame) -> DataFrame:
    """Return the extents of known categories that have new orders.

    ``first_late`` and ``last_late`` are the earliest and latest period endpoints strictly inside
    the extent, or null if there are none.
    """
    time = F.col("time")
    late_time = F.when(
        (F.col("first_order") < time) & (time < F.col("last_order")), time
    )
    return (
        periods.select(
            _CATEGORY, F.explode(F.array("first_order", "last_order")).alias("time")
        )
        .join(extents, _CATEGORY)
        .groupBy(*extents.columns)
        .agg(F.min(late_time).alias("first_late"), F.max(late_time).alias("last_late"))
    )


def _read_overlapping_silences(
    table: DailyTable, affected_extents: DataFrame
) -> DataFrame:
    """Read stored gaps that overlap a category's late orders. Skip the scan if no order is late."""
    late_ranges = affected_extents.dropna()
    lower_bound_micros = epoch_micros("first_late") - F.col("longest_micros")
    earliest_start = F.greatest("first_order", from_epoch_micros(lower_bound_micros))
    start, end = late_ranges.agg(F.min(earliest_start), F.max("last_late")).first()
    gaps = table.read_range(start, end) if start else table.read([])
    overlaps = "silent_from < last_late AND first_late < silent_until"
    return (
        lookup_join(gaps, late_ranges, [_CATEGORY])
        .filter(overlaps)
        .select(*gaps.columns)
    )


def _merge_extents(extents: DataFrame, spans: DataFrame) -> DataFrame:
    duration = epoch_micros("silent_until") - epoch_micros("silent_from")
    gap_durations = find_inactivity_gaps(spans).select(
        _CATEGORY, duration.alias("longest_micros")
    )
    return (
        extents.unionByName(spans, allowMissingColumns=True)
        .unionByName(gap_durations, allowMissingColumns=True)
        .groupBy(_CATEGORY)
        .agg(
            F.min("first_order").alias("first_order"),
            F.max("last_order").alias("last_order"),
            F.max("longest_micros").alias("longest_micros"),
        )
    )
