"""Example-based tests for lookups and reports, with parameters other than those the queries use."""

from datetime import timedelta
from decimal import Decimal

from ordertide.analytics.activity import SpikeRule, find_spike_candidates
from ordertide.analytics.history import build_version_history
from ordertide.analytics.log_health import consumer_lag, find_offset_gaps
from ordertide.analytics.order_quality import compute_watermark_losses
from ordertide.analytics.rollups import hourly_peaks, roll_up_by_period
from ordertide.analytics.series import fill_missing_windows
from ordertide.analytics.table_health import find_outage_gaps, reconcile
from ordertide.functions.clock import DAY, HOUR, floor_datetime
from ordertide.operators.lookups import as_of, compute_range_totals
from ordertide.operators.orders import assign_order_windows
from ordertide.schemas import (
    AVERAGE,
    KEY_LOOKUP,
    LANDED_ORDER,
    LOG_RECORD,
    METRICS,
    OFFSET_COMMIT,
    PRODUCTS,
    RANGE_LOOKUP,
    STAGED_METRICS,
    VOLUME,
)
from tests.builders import (
    time_at,
    make_df,
    make_metric,
    order,
    read_orders,
    make_record,
    values,
)


def make_df_from_tuples(spark, schema, *rows):
    return make_df(spark, schema, [dict(zip(schema.names, row)) for row in rows])


def test_as_of_join_has_unbounded_lookback_and_no_lookahead(spark):
    stored_df = make_df(
        spark,
        METRICS,
        [make_metric(0, revenue="1"), make_metric(900 * DAY, revenue="2")],
    )
    times = [-1e-6, 0, 900 * DAY - 1e-6, 900 * DAY]
    lookups_df = make_df_from_tuples(
        spark,
        KEY_LOOKUP,
        *((n, time_at(seconds), "A") for n, seconds in enumerate(times))
    )
    results = values(as_of(stored_df, lookups_df), "lookup_id", "revenue")
    assert results == [(0, None), (1, 1), (2, 1), (3, 2)]


def test_ranges_are_half_open_and_may_be_unbounded_or_reversed(spark):
    stored_df = make_df(
        spark,
        METRICS,
        [make_metric(0), make_metric(DAY, "A", "2"), make_metric(0, "B", "4")],
    )
    lookups_df = make_df_from_tuples(
        spark,
        RANGE_LOOKUP,
        (1, "A", time_at(0), time_at(DAY)),
        (2, "A", time_at(1e-6), None),
        (3, None, None, None),
        (4, None, time_at(DAY), time_at(0)),
    )
    assert values(compute_range_totals(stored_df, lookups_df)) == [
        (1, 1, 1, 1, 1),
        (2, 1, 2, 1, 2),
        (3, 3, 7, 3, Decimal("2.33")),
        (4, 0, 0, 0, None),
    ]


def test_dense_series_contains_windows_starting_in_range(spark):
    rows = [
        make_metric(-DAY, **{AVERAGE: Decimal(7)}),
        make_metric(60),
        make_metric(61, "B"),
        make_metric(120, "C"),
    ]
    assert values(
        fill_missing_windows(make_df(spark, METRICS, rows), time_at(1), time_at(91))
    ) == [
        (time_at(30), "A", 0, 0, True, 7),
        (time_at(60), "A", 1, 1, False, 1),
        (time_at(90), "A", 0, 0, True, 1),
    ]


def test_rollups_weight_averages_and_merge_product_lists(spark):
    rows = [
        make_metric(0, revenue="10", **{PRODUCTS: '["pen","ink"]', VOLUME: 4}),
        make_metric(30, revenue="10"),
        make_metric(60, revenue="5", **{PRODUCTS: "pen"}),
    ]
    assert values(roll_up_by_period(make_df(spark, METRICS, rows), lengths=[60])) == [
        (60, time_at(0), "A", 2, 20, 5, 4, 2),
        (60, time_at(60), "A", 1, 5, 1, 5, 0),
    ]


def test_reconcile_compares_product_lists_as_sets(spark):
    orders = [
        order(seconds, product=name)
        for seconds in (0, 30, 60)
        for name in ("ink", "pen")
    ]
    matching_measures = {PRODUCTS: '[ "pen", "\\u0069nk", "pen" ]', VOLUME: 2}
    rows = [
        make_metric(0, "A", "2", **matching_measures),
        make_metric(30, "A", "2", **{VOLUME: 2}),
        make_metric(90),
    ]
    orders_df = assign_order_windows(make_df(spark, LANDED_ORDER, orders))
    result_df = reconcile(
        make_df(spark, METRICS, rows), orders_df, time_at(0), time_at(DAY)
    )
    statuses = [status for _, status in values(result_df, "window_start", "status")]
    assert statuses == ["equal", "different", "missing", "unexpected"]


def test_outage_gaps_can_span_multiple_days(spark):
    stored_df = make_df(
        spark,
        METRICS,
        [make_metric(-29), make_metric(30), make_metric(120), make_metric(3 * DAY + 1)],
    )
    assert values(find_outage_gaps(stored_df, min_windows=2)) == [
        (time_at(60), time_at(120), 2),
        (time_at(150), time_at(3 * DAY), 3 * 2880 - 5),
    ]


def test_missing_offsets_count_as_gaps_but_not_consumer_lag(spark):
    records_df = make_df(
        spark, LOG_RECORD, [make_record(offset, None) for offset in (5, 6, 8, 2**40)]
    )
    commits_df = make_df_from_tuples(
        spark,
        OFFSET_COMMIT,
        (1, "slow", "orders", 0, 7),
        (2, "expired", "orders", 0, 4),
    )
    assert values(find_offset_gaps(records_df), "first_missing", "last_missing") == [
        (7, 7),
        (9, 2**40 - 1),
    ]
    lag = values(
        consumer_lag(records_df, commits_df),
        "consumer_group",
        "unread_records",
        "out_of_range",
    )
    assert lag == [("expired", 4, True), ("slow", 2, False)]


def test_version_history_adds_version_only_when_values_change(spark):
    revenue_by_load = {1: "1", 2: "1", 10**6: "1", 10**7: "3", 10**7 + 1: "1"}
    rows = [
        make_metric(revenue=revenue, load_id=load_id, row_id=load_id)
        for load_id, revenue in revenue_by_load.items()
    ]
    history_df = build_version_history(make_df(spark, STAGED_METRICS, rows))
    assert values(
        history_df, "version_number", "from_load_id", "to_load_id", "revenue_change"
    ) == [
        (1, 1, 10**7, None),
        (2, 10**7, 10**7 + 1, 2),
        (3, 10**7 + 1, None, -2),
    ]


def test_watermark_losses_match_per_order_reference_for_each_delay(spark, awkward):
    orders = read_orders(awkward)
    delays = [1, 45, 3571]

    def is_dropped(row: dict, delay: int) -> bool:
        deadline = floor_datetime(row["event_time"], 30) + timedelta(seconds=30 + delay)
        earlier_arrivals = (
            other for other in orders if other["received_at"] < row["received_at"]
        )
        return any(other["event_time"] >= deadline for other in earlier_arrivals)

    losses_df = compute_watermark_losses(make_df(spark, LANDED_ORDER, orders), delays)
    expected = [
        (delay, sum(is_dropped(row, delay) for row in orders)) for delay in delays
    ]
    assert values(losses_df, "delay_seconds", "dropped_orders") == expected


def test_window_counts_are_exact_for_fully_populated_hours(spark):
    volumes = {30 * window_index: 1 + window_index % 7 for window_index in range(240)}
    rows = [
        order(seconds) for seconds, volume in volumes.items() for _ in range(volume)
    ]
    orders_df = assign_order_windows(make_df(spark, LANDED_ORDER, rows).repartition(5))

    peaks = values(
        hourly_peaks(orders_df), "active_windows", "peak_window_start", "peak_volume"
    )
    assert peaks == [(120, time_at(180), 7), (120, time_at(HOUR + 150), 7)]
    assert values(
        find_spike_candidates(orders_df, SpikeRule(min_orders=1, windows_before=120))
    ) == [
        (
            time_at(start),
            "A",
            volume,
            sum(volumes.get(start - 30 * n, 0) for n in range(1, 121)),
        )
        for start, volume in volumes.items()
    ]
