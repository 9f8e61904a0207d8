"""Tests for loading staged rows under each conflict policy and for downstream updates."""

from collections import defaultdict
from random import Random
from unittest.mock import Mock

import pytest
from ordertide.functions.clock import DAY, HOUR
from ordertide.operators import strict_insert
from ordertide.operators.strict_insert import compute_insert_outcomes
from ordertide.plans.rollups import build_rollup, refresh_rollup
from ordertide.queries import sql
from ordertide.queries.loads import metrics_insert_strict
from ordertide.schemas import KEY, METRICS, STAGED_METRICS
from tests.builders import (
    time_at,
    make_df,
    generate_metrics,
    make_metric,
    read_rows,
    make_staged_rows,
    values,
)
from tests.compare import run_sql

LOADS = make_staged_rows(
    [make_metric(0, "old", "2"), make_metric(0, "new", "2")],
    [make_metric(0, "new", "3"), make_metric(0, None)],
    [make_metric(0, "new", "4"), make_metric(30, "twice"), make_metric(30, "twice")],
    [make_metric(DAY, "last", "5")],
)


def reference_insert_outcomes(
    staged: list[dict], stored: list[dict], invalid_ids=()
) -> list[tuple]:
    """Return the expected strict insert outcomes, applying each load in order as a transaction."""
    loads = defaultdict(list)
    for row in staged:
        loads[row["load_id"]].append(row)
    existing_keys = {(row[KEY[0]], row[KEY[1]]) for row in stored}
    outcomes = []
    for load_id, rows in sorted(loads.items()):
        keys = {(row[KEY[0]], row[KEY[1]]) for row in rows}
        if any(row["row_id"] in invalid_ids for row in rows):
            outcome = "invalid_row"
        elif len(keys) < len(rows):
            outcome = "repeated_key"
        elif keys & existing_keys:
            outcome = "key_exists"
        else:
            outcome = "committed"
            existing_keys |= keys
        outcomes.append((load_id, len(rows), outcome))
    return outcomes


def test_strict_insert_matches_sequential_reference(spark, data_dir):
    validation_results = run_sql(
        data_dir, sql.load_statement("metrics_validate")
    ).to_pylist()
    invalid_ids = {row["row_id"] for row in validation_results if not row["is_valid"]}
    staged = read_rows(data_dir, "metric_loads")
    stored = read_rows(data_dir, "stored_metrics")
    assert values(metrics_insert_strict(spark, data_dir)) == reference_insert_outcomes(
        staged, stored, invalid_ids
    )


@pytest.mark.parametrize("stretch", [15, 10_000])
def test_strict_insert_resolves_long_conflict_chains(spark, stretch):
    rng = Random(3)
    chained_loads = [[make_metric(30 * n), make_metric(30 * n + 30)] for n in range(40)]
    random_loads = [
        [make_metric(30 * n) for n in rng.sample(range(35, 120), 3)] for _ in range(40)
    ]
    backfill = [make_metric(30 * n, "B") for n in range(40)]
    loads = make_staged_rows(
        *chained_loads,
        [*backfill, make_metric(1200)],
        *random_loads,
        *([row] for row in backfill),
    )
    staged_df = make_df(spark, STAGED_METRICS, loads)
    stored_df = make_df(spark, METRICS, [])
    assert values(
        compute_insert_outcomes(staged_df, stored_df, loads_per_walk=stretch)
    ) == reference_insert_outcomes(loads, [])


def test_rollup_refresh_shuffles_only_affected_hours_even_when_far_apart(
    spark, tmp_path, tasks
):
    stored_df = generate_metrics(spark, windows=1_200, categories=200)
    build_rollup(stored_df, str(tmp_path))
    changed_df = make_df(
        spark, METRICS, [make_metric(-20_000 * DAY, "7"), make_metric(9 * HOUR, "7")]
    )
    with tasks() as task_metrics:
        report_df = refresh_rollup(stored_df, changed_df, str(tmp_path))
    assert sum(task.shuffled_rows for task in task_metrics) < 50
    assert values(report_df, "hour_start", "order_volume") == [(time_at(9 * HOUR), 120)]


def test_strict_insert_resolves_independent_conflict_groups_in_one_pass(
    spark, monkeypatch
):
    pass_spy = Mock(wraps=strict_insert._sure_winners)
    monkeypatch.setattr(strict_insert, "_sure_winners", pass_spy)
    chained_loads = (
        [make_metric(30 * n, category), make_metric(30 * n + 30, category)]
        for category in "ABC"
        for n in range(8)
    )
    loads = make_staged_rows(*chained_loads)
    staged_df = make_df(spark, STAGED_METRICS, loads)
    stored_df = make_df(spark, METRICS, [])
    assert values(
        compute_insert_outcomes(staged_df, stored_df, loads_per_walk=8)
    ) == reference_insert_outcomes(loads, [])
    assert pass_spy.call_count == 1
