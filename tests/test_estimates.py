"""Test sketch error bounds against exact counts computed in pure Python."""

import math
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from ordertide.analytics import sketches
from ordertide.functions.clock import DAY, HOUR, floor_datetime, time_literal
from ordertide.plans.rollups import write_product_sketches
from ordertide.queries import estimates, streams
from tests.builders import START, read_orders


def group_values_by_key(orders, key_fn, field):
    groups = defaultdict(list)
    for row in orders:
        groups[key_fn(row)].append(row[field])
    return groups


def assert_close_counts(estimates_by_key: dict, products_by_key: dict):
    """Check each key's (order volume, distinct estimate) against its list of ordered products."""
    assert estimates_by_key.keys() == products_by_key.keys()
    relative_errors = []
    for key, (volume, estimate) in estimates_by_key.items():
        exact = len(set(products_by_key[key]))
        assert volume == len(products_by_key[key]) and estimate >= 1
        relative_errors.append(
            0 if abs(estimate - exact) <= 2 else abs(estimate - exact) / exact
        )
    assert max(relative_errors, default=0) <= 0.05


def test_distinct_products_by_hour_day_and_overall(spark, data_dir):
    products = defaultdict(list)
    for row in read_orders(data_dir):
        hour, day = (
            floor_datetime(row["event_time"], seconds) for seconds in (HOUR, DAY)
        )
        for period in (("hour", hour), ("day", day), ("all", None)):
            products[*period, row["product_category"]].append(row["product"])
    rows = estimates.approx_unique_products_rollup(spark, data_dir).collect()
    assert len(rows) == len(products)
    assert_close_counts({row[:3]: row[3:] for row in rows}, products)


def test_streaming_distinct_products_per_window(spark, data_dir):
    orders = read_orders(data_dir)
    products = group_values_by_key(
        orders, lambda row: floor_datetime(row["event_time"], 30), "product"
    )
    rows = streams.approx_unique_products_stream(spark, data_dir).collect()
    assert len(rows) == len(products)
    assert_close_counts({row[0]: row[1:] for row in rows}, products)


def test_quantiles_are_observed_amounts_within_rank_error(spark, data_dir):
    orders = read_orders(data_dir)
    amounts = group_values_by_key(
        orders, lambda r: (r["event_time"].date(), r["product_category"]), "amount"
    )
    rows = estimates.approx_order_value_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(amounts)
    for row in rows:
        sorted_amounts = sorted(amounts[row[:2]])
        assert row.order_volume == len(sorted_amounts) and row.p50 <= row.p90 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = max(1, math.floor((quantile - 0.005) * len(sorted_amounts)))
            assert (
                estimate
                in sorted_amounts[
                    min_rank - 1 : math.ceil((quantile + 0.005) * len(sorted_amounts))
                ]
            )


def test_finds_all_frequent_products_with_bounded_count_error(spark, data_dir):
    products_by_day = group_values_by_key(
        read_orders(data_dir), lambda row: row["event_time"].date(), "product"
    )
    exact_counts = {day: Counter(products) for day, products in products_by_day.items()}
    rows = estimates.approx_frequent_products(spark, data_dir).collect()
    for day, product, day_orders, estimate in rows:
        assert day_orders == len(products_by_day[day])
        assert exact_counts[day][product] >= 0.004 * day_orders
        assert abs(estimate - exact_counts[day][product]) <= 0.001 * day_orders
    expected_frequent = {
        (day, product)
        for day in products_by_day
        for product, count in exact_counts[day].items()
        if count >= 0.005 * len(products_by_day[day])
    }
    assert expected_frequent <= {row[:2] for row in rows}


def make_skewed_orders(spark, n_orders):
    """Generate orders within one hour: 100 products have 0.5% each and the rest appear once."""
    row_id = F.col("id")
    return spark.range(n_orders, numPartitions=16).select(
        time_literal(START).alias("event_time"),
        F.lit("A").alias("product_category"),
        F.when(row_id < n_orders / 2, row_id % 100)
        .otherwise(row_id)
        .cast("string")
        .alias("product"),
        ((row_id * 7919 % n_orders + 1) / 100).cast("decimal(12,2)").alias("amount"),
    )


def test_sketch_size_and_error_are_bounded_at_high_cardinality(spark, tmp_path):
    orders_df = make_skewed_orders(spark, 1_000_000)

    sketches_df = write_product_sketches(orders_df, str(tmp_path)).read()
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 17_000
    for row in sketches.estimate_distinct_products(sketches_df).collect():
        assert abs(row.product_estimate - 500_100) < 0.03 * 500_100

    frequent_rows = sketches.frequent_products(orders_df).collect()
    assert sorted(int(row.product) for row in frequent_rows) == list(range(100))
    assert all(abs(row.order_estimate - 5_000) <= 500 for row in frequent_rows)

    median = sketches.order_value_quantiles(orders_df).first().p50
    assert abs(median - Decimal(5_000)) <= 50
