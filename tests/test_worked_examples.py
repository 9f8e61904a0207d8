"""Query tests on small edge-case datasets with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from ordertide.functions.clock import DAY
from ordertide.queries.catalog import all_queries
from ordertide.schemas import AVERAGE, KEY, PRODUCTS, REVENUE, VOLUME
from tests.builders import (
    time_at,
    make_metric,
    order,
    make_record,
    values,
    write_dataset,
)

EVE, TODAY = date(2024, 3, 9), date(2024, 3, 10)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: all_queries()[name](
        spark, write_dataset(tmp_path, **tables)
    )


def test_subtotals_sum_revenue_and_count_distinct_products(run):
    orders = [order(-1e-6, "0.01"), order(0, "0.02"), order(0, "5.00", continent=None)]
    rows = values(run("revenue_subtotals", order_events=orders))
    assert len(rows) == 12
    assert rows[0] == (None, None, None, Decimal("0.03"), 2, Decimal("0.02"), 1)
    assert rows[-1] == (TODAY, "A", "Asia", Decimal("0.02"), 1, Decimal("0.02"), 1)


def test_top_products_include_negative_revenue_and_break_ties_by_code_point(run):
    negative_orders = [
        order(0, "-1.00", product=name) for name in ("é", "b", "a", "Z", "a ")
    ]
    orders = [*negative_orders, order(1, "1.00"), order(2, "-1.00")]
    top = values(
        run("top_products_per_category_day", order_events=orders), "place", "product"
    )
    assert top == [(1, "pen"), (2, "Z"), (3, "a"), (4, "a "), (5, "b")]


def test_revenue_share_uses_window_total_and_is_null_unless_total_is_positive(run):
    first_window = [
        make_metric(0, name, revenue)
        for name, revenue in zip("BACD", ("6", "6", "0", "-8"))
    ]
    result_df = run(
        "top_categories_per_window",
        stored_metrics=[*first_window, make_metric(30, "A", "0")],
    )
    assert values(result_df.drop("revenue")) == [
        (time_at(0), 1, "A", 1.5),
        (time_at(0), 2, "B", 1.5),
        (time_at(0), 3, "C", 0),
        (time_at(30), 1, "A", None),
    ]


def test_product_index_unescapes_json_and_counts_distinct_windows(run):
    keys = [(0, "A"), (0, "B"), (30, "A"), (60, "C")]
    product_lists = ['["p", "\\u0070"]', '["p"]', '["p"]', '["p",1]']
    metrics = [
        make_metric(*key, **{PRODUCTS: text}) for key, text in zip(keys, product_lists)
    ]
    index_df = run("product_window_index", stored_metrics=metrics)
    assert values(index_df) == [("p", time_at(0), time_at(30), 2, 2)]


def test_moving_revenue_window_spans_midnight_and_excludes_lower_bound(run):
    metrics = [
        make_metric(-30, revenue="1"),
        make_metric(0, revenue="10"),
        make_metric(270, revenue="100"),
    ]
    result_df = run("metrics_moving_revenue", stored_metrics=metrics).drop(*KEY)
    assert values(result_df) == [(1, 1, 1, 1), (10, 11, 10, 9), (100, 110, 110, 100)]


def test_weekly_growth_handles_negative_baseline_and_is_null_for_new_category(run):
    previous_week = [
        make_metric(0, "loss", "-4"),
        make_metric(0, "gone", "2"),
        make_metric(DAY, "too recent"),
    ]
    current_week = [
        make_metric(7 * DAY, "loss", "2"),
        make_metric(8 * DAY - 30, "new", "3"),
    ]
    result_df = run(
        "revenue_week_over_week", stored_metrics=previous_week + current_week
    ).drop("window_date")
    assert values(result_df) == [
        ("gone", 0, 2, -1),
        ("loss", 2, -4, 1.5),
        ("new", 3, 0, None),
    ]


def test_audit_flags_each_inconsistency_and_accepts_half_up_rounding(run):
    metrics = [
        make_metric(
            0,
            "ok",
            "-0.05",
            **{VOLUME: 2, AVERAGE: Decimal("-0.03"), PRODUCTS: '["b", "a"]'}
        ),
        make_metric(0, "average", "0.05", **{VOLUME: 2, AVERAGE: Decimal("0.02")}),
        make_metric(1e-6, "grid"),
        make_metric(0, "products", **{PRODUCTS: '["a","b"]'}),
        make_metric(0, "volume", **{VOLUME: 0}),
    ]
    assert values(
        run("stored_metrics_audit", stored_metrics=metrics).drop("window_start")
    ) == [
        ("average", False, False, True, False),
        ("grid", True, False, False, False),
        ("products", False, False, False, True),
        ("volume", False, True, False, True),
    ]


def test_overcount_identifies_original_by_arrival_time_not_event_time(run):
    original = order(60, "5.00", order_id="same")
    backdated = order(0, "7.00", order_id="same", received_at=time_at(DAY))
    result_df = run(
        "resent_order_overcount", order_events=[original, original, backdated, order(1)]
    )
    assert values(result_df) == [
        (time_at(0), "A", 2, 8, 1, 7),
        (time_at(60), "A", 2, 10, 1, 5),
    ]


def test_empty_string_continent_is_counted_and_ranks_first_on_tie(run):
    orders = [order(continent=name) for name in ("Asia", "", "asia", "Asia", "")]
    assert values(run("continent_breakdown_per_category", order_events=orders)) == [
        (time_at(0), "A", 5, [("", 2), ("Asia", 2), ("asia", 1)], 3, "", 2)
    ]


def test_rewind_requires_offset_decrease_in_commit_id_order(run):
    consumer_partition = {
        "consumer_group": "g",
        "topic": "orders",
        "record_partition": 0,
    }
    commits = [
        consumer_partition
        | {"commit_id": id_, "next_offset": offset, "committed_at": time_at(-id_)}
        for id_, offset in [(1, 10), (2, 10), (10**6, 4), (10**6 + 1, 5)]
    ]
    other_group_commit = commits[0] | {
        "commit_id": 3,
        "next_offset": 0,
        "consumer_group": "h",
    }
    result_df = run(
        "offset_commit_rewinds", offset_commits=[*commits, other_group_commit]
    )
    assert values(result_df, "commit_id", "from_offset", "rewound_offsets") == [
        (10**6, 10, 6)
    ]


def test_order_falls_in_five_sliding_windows_with_exclusive_end(run):
    result_df = run(
        "sliding_revenue_stream",
        order_events=[order(0, "0.01"), order(299.999999, "0.02")],
    )
    totals = values(result_df, "window_start", "order_volume", "avg_order_value")
    assert [start for start, *_ in totals] == [
        time_at(60 * minute) for minute in range(-4, 5)
    ]
    assert [row for row in totals if row[1] > 1] == [(time_at(0), 2, Decimal("0.02"))]


def test_category_variants_are_grouped_under_most_frequent_spelling(run):
    names = ["Café Cups", "Café Cups", " CAFÉ  cups", "Café Cups", "Cafe Cups"]
    orders = [order(product_category=name) for name in names]
    result_df = run("metrics_unified_spellings", order_events=orders)
    assert values(result_df, "product_category", VOLUME) == [
        ("Cafe Cups", 1),
        ("Café Cups", 4),
    ]


def test_key_lookup_matches_exactly_and_returns_no_duplicates(run):
    lookup_keys = [(0, "A"), (0, "A"), (30, "A "), (30.000001, "A"), (30, None)]
    lookups = [
        dict(zip(KEY, (time_at(s), name)), lookup_id=n)
        for n, (s, name) in enumerate(lookup_keys)
    ]
    metrics = [make_metric(0, revenue="1"), make_metric(30, revenue="2")]
    assert values(
        run("metrics_by_key", stored_metrics=metrics, key_lookups=lookups), REVENUE
    ) == [1]


def test_field_drift_counts_fields_by_raw_json_type(run):
    # All payloads, including the malformed ones, are synthetic test data.
    valid_payloads = [
        b'{"\\u0061": 1e999, "b": {"c": 1}}',
        b'{"a": "1", "": null, "b": []}',
        b" {} ",
    ]
    invalid_payloads = [
        None,
        b"",
        b"null",
        b"[{}]",
        b'"{}"',
        b'{"a": ',
        b'{"a": "\xff"}',
        b"{'a': NaN}",
    ]
    records = [
        make_record(n, value)
        for n, value in enumerate(valid_payloads + invalid_payloads, 1)
    ]
    previous_day_record = make_record(
        0, b'{"a": 2, "A": true}', record_time=time_at(-1)
    )
    assert values(
        run("order_message_field_drift", order_log=[previous_day_record, *records])
    ) == [
        (EVE, "A", "boolean", 1, 1, time_at(-1)),
        (EVE, "a", "number", 1, 1, time_at(-1)),
        (TODAY, "", "null", 1, 3, time_at(0)),
        (TODAY, "a", "number", 1, 3, time_at(-1)),
        (TODAY, "a", "string", 1, 3, time_at(0)),
        (TODAY, "b", "array", 1, 3, time_at(0)),
        (TODAY, "b", "object", 1, 3, time_at(0)),
    ]
