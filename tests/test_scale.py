"""Tests that skew-aware operators match naive implementations and query plans have the expected shape."""

import math
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordertide.analytics.sales import build_sales_cube
from ordertide.analytics.trends import revenue_trend, smoothed_revenue
from ordertide.functions.clock import DAY, HOUR, time_literal
from ordertide.operators.joins import BROADCAST_LIMIT_SETTING, lookup_join
from ordertide.operators.quantiles import exact_percentiles
from ordertide.operators.running import (
    pair_consecutive_items,
    running_min,
    running_sum,
    with_running_aggregates,
)
from ordertide.queries.catalog import all_queries
from ordertide.schemas import AMOUNT, LONG, METRICS, columns
from tests.builders import time_at, make_df, make_metric, values
from tests.compare import assert_same_table


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def without_broadcasts(setting):
    def disable_broadcasts():
        setting(BROADCAST_LIMIT_SETTING, -1)
        setting("spark.sql.autoBroadcastJoinThreshold", -1)

    return disable_broadcasts


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half the rows are duplicates with a single hot key."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, 0).when(row_id % 101 > 0, row_id % 500)
    return spark.range(20_000, numPartitions=16).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_falls_back_to_sort_merge_join(
    spark, without_broadcasts, plan, skewed, how
):
    lookup_df = spark.range(600).select(
        (F.col("id") % 300).cast("int").alias("key"), "id"
    )
    assert "BroadcastHashJoin" in plan(lookup_join(skewed, lookup_df, ["key"], how))
    without_broadcasts()
    joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert "SortMergeJoin" in plan(joined_df)
    assert values(joined_df) == values(skewed.join(lookup_df, "key", how))


def test_hot_key_is_split_across_partitions(spark, setting, without_broadcasts, skewed):
    without_broadcasts()
    setting("spark.sql.shuffle.partitions", 32)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    joined_df = lookup_join(skewed, spark.range(500).toDF("key"), ["key"])
    assert (
        max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count"))
        < 20_000 / 6
    )


@pytest.mark.parametrize(
    "name",
    [
        "consumer_lag",
        "late_order_repair",
        "metrics_as_of_lookup",
        "metrics_catch_up_from_offsets",
        "metrics_insert_strict",
        "metrics_load",
        "metrics_load_freshness",
        "metrics_range_totals",
        "metrics_window_product_scope",
        "product_category_prediction",
        "robust_order_value",
        "watermark_delay_tuning",
        "window_anomaly_scores",
    ],
)
def test_results_match_with_and_without_broadcast_joins(
    spark, awkward, without_broadcasts, name
):
    def run_query():
        return all_queries()[name](spark, awkward).drop("loaded_at").toArrow()

    broadcast_result = run_query()
    without_broadcasts()
    assert_same_table(run_query(), broadcast_result)


@pytest.fixture
def one_order_per_product(spark):
    return spark.range(20_000).select(
        time_literal(time_at(0)).alias("event_time"),
        F.lit("A").alias("product_category"),
        F.lit("Asia").alias("continent"),
        F.col("id").cast("string").alias("product"),
        F.lit(1).cast(AMOUNT).alias("amount"),
    )


def test_sales_cube_does_not_shuffle_products_per_grouping_set(
    one_order_per_product, tasks
):
    with tasks() as task_metrics:
        totals = values(
            build_sales_cube(one_order_per_product), "revenue", "product_count"
        )
    assert totals == [(20_000, 20_000)] * 8
    assert sum(task.shuffled_rows for task in task_metrics) < 3 * 20_000


def test_sales_cube_partition_count_scales_with_order_count(
    one_order_per_product, plan, monkeypatch
):
    monkeypatch.setattr("ordertide.analytics.sales._ORDERS_PER_TASK", 900)
    for order_count, expected_partitions in ((10_000, 12), (20_000, 23)):
        plan_text = plan(build_sales_cube(one_order_per_product.limit(order_count)))
        assert f", {expected_partitions}), REPARTITION_BY_NUM" in plan_text


@pytest.fixture
def series(spark):
    rng = Random(2)
    rows = [
        {
            "name": rng.choice([1, 1, 2]),
            "step": step,
            "value": rng.choice([None, *range(9)]),
        }
        for step in rng.sample(range(-500, 500), 200)
    ]
    return make_df(spark, columns(name=LONG, step=LONG, value=LONG), rows)


def test_blockwise_running_aggregates_match_per_series_window(series):
    blockwise_df = with_running_aggregates(
        series,
        ["name"],
        F.shiftright("step", 4),
        ["step"],
        total=running_sum("value"),
        least_after=running_min("value").backwards().before(),
    )
    series_window = Window.partitionBy("name").orderBy("step")
    following_window = series_window.rowsBetween(1, Window.unboundedFollowing)
    assert values(blockwise_df) == values(
        series.select(
            "*",
            F.sum("value").over(series_window),
            F.min("value").over(following_window),
        )
    )


def test_blockwise_consecutive_pairs_match_per_series_lag(series):
    previous_step = F.lag("step").over(Window.partitionBy("name").orderBy("step"))
    pairs_df = pair_consecutive_items(
        series, ["name"], F.shiftright("step", 4), F.col("step")
    )
    assert values(pairs_df) == values(
        series.select("name", previous_step, "step").dropna()
    )


def test_percentiles_are_exact(spark):
    rng = Random(4)
    groups = {
        n: [rng.randint(-9, 9) * 10**6 for _ in range(n)] for n in (1, 2, 20, 999)
    }
    rows = [
        {"size": size, "value": value}
        for size in groups
        for value in [*groups[size], None]
    ]
    df = make_df(spark, columns(size=LONG, value=LONG), rows)
    assert values(exact_percentiles(df, ["size"], "value", p50=50, p95=95)) == [
        (
            size,
            *(
                sorted(group)[math.ceil(size * percentile / 100) - 1]
                for percentile in (50, 95)
            ),
        )
        for size, group in groups.items()
    ]


@pytest.mark.parametrize("weight", [0.1, 0.9, 0.0001])
def test_multi_year_exponential_smoothing_matches_hourly_recurrence(spark, weight):
    rng = Random(6)
    hours = [0, *rng.sample(range(30_000), 3_000)]
    revenue = {hour: rng.randint(1, 10**12) for hour in hours}
    level, expected = revenue[0], [revenue[0]]
    for hour in range(1, 30_000):
        level = weight * revenue.get(hour, 0) + (1 - weight) * level
        expected += [level] if hour in revenue else []
    stored_df = make_df(
        spark,
        METRICS,
        [make_metric(h * HOUR, revenue=str(r)) for h, r in revenue.items()],
    )
    smoothed = values(
        smoothed_revenue(stored_df, weight), "hour_start", "smoothed_revenue"
    )
    assert smoothed[0] == (time_at(0), revenue[0])
    assert [value for _, value in smoothed] == pytest.approx(expected, rel=1e-9)


def test_flat_trends_have_exactly_zero_slope(spark):
    daily_revenue = {
        "constant": ["0.10"] * 3,
        "level": ["9999999999999.97", "0.01", "9999999999999.97"],
        "rising": ["9999999999999.97", "9999999999999.98", "9999999999999.99"],
    }
    rows = [
        make_metric(day * DAY, category, daily_revenue[category][day])
        for category in daily_revenue
        for day in range(3)
    ]
    trend_df = revenue_trend(make_df(spark, METRICS, rows))
    assert values(trend_df, "product_category", "slope", "r_squared") == [
        ("constant", 0, None),
        ("level", 0, 0),
        ("rising", pytest.approx(0.01), pytest.approx(1)),
    ]
    single_day_trend_df = revenue_trend(make_df(spark, METRICS, [make_metric()]))
    assert values(single_day_trend_df) == [("A", 1, None, None, None)]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("metrics_by_category", "PushedFilters: [In(product_category"),
        ("metrics_by_time_range", "GreaterThanOrEqual(window_start"),
        ("metrics_outage_gaps", "ReadSchema: struct<window_start:timestamp_ntz>"),
        ("metrics_reconcile", "EqualTo(topic,orders)"),
        ("order_volume_per_continent", "partial_count"),
        ("top_categories_per_window", "WindowGroupLimit"),
        ("top_products_per_category_day", "WindowGroupLimit"),
    ],
)
def test_plans_reduce_data_before_shuffle(spark, awkward, plan, name, expected):
    assert expected in plan(all_queries()[name](spark, awkward))


@pytest.mark.parametrize("name", ["consumer_lag", "order_log_offset_gaps"])
def test_log_health_queries_prune_record_value_column(spark, awkward, plan, name):
    assert "record_value" not in plan(all_queries()[name](spark, awkward))


@pytest.mark.parametrize(
    "name",
    [
        "category_revenue_trend",
        "metrics_as_of_lookup",
        "metrics_dense_series",
        "metrics_range_totals",
    ],
)
def test_plans_avoid_cartesian_products_and_nested_loop_joins(
    spark, awkward, plan, name
):
    plan_text = plan(all_queries()[name](spark, awkward))
    assert "CartesianProduct" not in plan_text and "NestedLoopJoin" not in plan_text
