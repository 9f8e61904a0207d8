"""Tests for metric aggregation and the metrics table constraints."""

import json
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordertide.functions.clock import floor_datetime
from ordertide.operators.constraints import filter_invalid_rows, filter_valid_rows
from ordertide.operators.metrics import compute_metrics
from ordertide.operators.orders import assign_order_windows
from ordertide.schemas import (
    AVERAGE,
    KEY,
    LANDED_ORDER,
    MEASURES,
    METRICS,
    PRODUCTS,
    REVENUE,
    STAGED_METRICS,
    VOLUME,
)
from tests.builders import (
    time_at,
    make_df,
    make_metric,
    order,
    make_staged_rows,
    values,
)

order_strategy = st.builds(
    order,
    seconds=st.sampled_from([-1e-6, 0, 15, 29.999999, 30, 86_400]),
    amount=st.decimals(-1000, 1000, places=2).map(str),
    product=st.text('ab é"\\\U0001f33f', max_size=2),
    product_category=st.sampled_from(["A", "a", "A ", ""]),
)


def reference_metrics(orders: list[dict]) -> list[tuple]:
    groups = defaultdict(list)
    for row in orders:
        groups[floor_datetime(row["event_time"], 30), row["product_category"]].append(
            row
        )
    rows = []
    for key, group in sorted(groups.items()):
        revenue = sum(row["amount"] for row in group)
        mean = (revenue / len(group)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        products = sorted({row["product"] for row in group})
        products_json = json.dumps(products, ensure_ascii=False, separators=(",", ":"))
        rows.append((*key, revenue, mean, len(group), products_json))
    return rows


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(st.lists(order_strategy, min_size=20, max_size=80), st.integers(1, 5))
def test_metrics_match_reference_for_any_orders_and_partitioning(
    spark, orders, num_partitions
):
    landed_df = make_df(spark, LANDED_ORDER, orders).repartition(num_partitions)
    assert values(
        compute_metrics(assign_order_windows(landed_df)), *KEY, *MEASURES
    ) == reference_metrics(orders)


@pytest.mark.parametrize(
    ("column", "last_valid", "first_invalid", "reason"),
    [
        ("product_category", "\U0001f33f" * 400, "x" * 400 + " ", "too_long"),
        (
            REVENUE,
            Decimal("9999999999999.9949"),
            Decimal("9999999999999.9950"),
            "out_of_range",
        ),
        (AVERAGE, Decimal("-99999999.9949"), Decimal("-99999999.9950"), "out_of_range"),
        (VOLUME, 2**31 - 1, 2**31, "out_of_range"),
        (VOLUME, -(2**31), -(2**31) - 1, "out_of_range"),
        (PRODUCTS, "", None, "null"),
        ("window_start", time_at(1.5), None, "null"),
    ],
)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_constraint_boundaries_are_exact(
    spark, setting, ansi, column, last_valid, first_invalid, reason
):
    setting("spark.sql.ansi.enabled", ansi)
    rows = make_staged_rows(
        [make_metric() | {column: last_valid}, make_metric() | {column: first_invalid}]
    )
    staged_df = make_df(spark, STAGED_METRICS, rows)
    assert values(filter_valid_rows(staged_df, keep=["row_id"]), "row_id") == [1]
    rejected = values(filter_invalid_rows(staged_df), column, "violations")
    assert rejected == [(first_invalid, [(column, reason)])]
