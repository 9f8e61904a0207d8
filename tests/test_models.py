"""Tests for iterative algorithms and ML models against Python references and held-out data."""

import statistics
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from operator import itemgetter
from unittest.mock import Mock

import numpy as np
import pytest

from ordertide.analytics import robust_value
from ordertide.analytics.anomalies import score_windows
from ordertide.analytics.categorize import categorize_products
from ordertide.analytics.clusters import cluster_profiles
from ordertide.analytics.forecast import forecast_day
from ordertide.analytics.robust_value import compute_clipped_order_stats
from ordertide.functions.clock import DAY, HOUR
from ordertide.plans.refile import impute_missing_categories
from ordertide.queries import estimates
from ordertide.queries.recovery import uncategorized_order_recovery
from ordertide.schemas import LANDED_ORDER, METRICS, VOLUME
from tests.builders import (
    time_at,
    make_df,
    make_metric,
    order,
    read_orders,
    read_rows,
    values,
)


def clip(amounts: list[Fraction]) -> list[Fraction]:
    for _ in range(10):
        mean, variance = statistics.mean(amounts), statistics.pvariance(amounts)
        amounts = [amount for amount in amounts if (amount - mean) ** 2 <= 9 * variance]
    return amounts


def test_robust_order_value_matches_exact_sigma_clipping(spark, data_dir):
    amounts = defaultdict(list)
    for row in read_orders(data_dir):
        amounts[row["product_category"]].append(Fraction(row["amount"]))
    rows = estimates.robust_order_value(spark, data_dir).collect()
    assert sorted(row.product_category for row in rows) == sorted(amounts)
    for category, volume, inlier_count, mean, stddev in rows:
        inliers = clip(amounts[category])
        assert (volume, inlier_count) == (len(amounts[category]), len(inliers))
        assert mean == pytest.approx(float(statistics.mean(inliers)), rel=1e-12)
        assert stddev == pytest.approx(statistics.pstdev(inliers), rel=1e-12)


def test_clipping_retains_amount_at_exactly_three_sigma(spark):
    def make_category_orders(category, baseline_count):
        baseline_orders = [
            order(amount="9999999999.10", product_category=category)
        ] * baseline_count
        return [
            *baseline_orders,
            order(amount="9999999999.17", product_category=category),
        ]

    orders_df = make_df(
        spark,
        LANDED_ORDER,
        make_category_orders("at", 9) + make_category_orders("beyond", 10),
    )
    stats = values(
        compute_clipped_order_stats(orders_df),
        "product_category",
        "kept_orders",
        "stddev_amount",
    )
    assert stats == [("at", 10, pytest.approx(0.021)), ("beyond", 10, 0.0)]


def count_hourly_orders(data_dir):
    return Counter(
        (row["product_category"], row["event_time"].date(), row["event_time"].hour)
        for row in read_orders(data_dir)
    )


def test_forecast_covers_every_trained_category_and_hour(spark, data_dir):
    counts = count_hourly_orders(data_dir)
    train_categories = {
        category
        for category, day, _ in counts
        if date(2024, 3, 2) <= day <= date(2024, 3, 10)
    }
    rows = estimates.category_volume_forecast(spark, data_dir).collect()
    hours = [datetime(2024, 3, 11, hour) for hour in range(24)]
    assert sorted(row[:2] for row in rows) == [
        (c, hour) for c in sorted(train_categories) for hour in hours
    ]
    for category, hour, actual, predicted in rows:
        assert actual == counts[category, hour.date(), hour.hour]
        assert 0 <= predicted < float("inf")


def test_forecast_is_no_worse_than_hourly_mean_on_held_out_day(spark, shop_data):
    counts = count_hourly_orders(shop_data)
    model_errors, baseline_errors = [], []
    for category, hour, actual, predicted in estimates.category_volume_forecast(
        spark, shop_data
    ).collect():
        mean = (
            sum(counts[category, date(2024, 3, day), hour.hour] for day in range(2, 11))
            / 9
        )
        model_errors.append((predicted - actual) ** 2)
        baseline_errors.append((mean - actual) ** 2)
    assert sum(model_errors) <= sum(baseline_errors)


def test_forecast_has_zero_error_for_perfectly_periodic_categories(spark):
    hour_by_category = {"bread": 7, "wine": 20}
    rows = [
        order(day * DAY + hour * HOUR, product_category=category)
        for day in range(-3, 1)
        for category, hour in hour_by_category.items()
    ]
    forecast = forecast_day(
        make_df(spark, LANDED_ORDER, rows), time_at(0).date(), training_days=3
    )
    assert tuple(forecast.errors().first()) == (0, 0)


def test_forecast_ignores_orders_outside_training_period(spark):
    train_rows = [order(-DAY), order(-DAY + HOUR), order(-2 * DAY)]
    out_of_range_rows = [order(-2 * DAY - 1), order(0), order(5 * HOUR), order(DAY)]
    train_only_forecast, all_orders_forecast = (
        forecast_day(
            make_df(spark, LANDED_ORDER, rows), time_at(0).date(), training_days=2
        )
        for rows in (train_rows, train_rows + out_of_range_rows)
    )
    prediction_cols = ("hour_start", "predicted_orders")
    assert values(train_only_forecast.hours, *prediction_cols) == values(
        all_orders_forecast.hours, *prediction_cols
    )
    assert all_orders_forecast.errors().first().baseline_error == pytest.approx(
        (0.5**2 + 1) / 24
    )


def squared_distances(profiles: dict, assignments: dict) -> dict:
    members = defaultdict(list)
    for category, profile in profiles.items():
        members[assignments[category]].append(profile)
    centroids = {
        cluster_id: np.mean(rows, axis=0) for cluster_id, rows in members.items()
    }
    return {
        category: ((row - centroids[assignments[category]]) ** 2).sum()
        for category, row in profiles.items()
    }


def test_cluster_inertia_is_no_worse_than_quarter_day_baseline(spark, data_dir):
    counts = defaultdict(lambda: np.zeros(24))
    for (category, _, hour), order_count in count_hourly_orders(data_dir).items():
        counts[category][hour] += order_count
    profiles = {
        name: row / row.sum() for name, row in counts.items() if row.sum() >= 20
    }
    peak_quarters = {
        name: counts[name].reshape(4, 6).sum(axis=1).argmax() for name in profiles
    }

    rows = estimates.category_profile_clusters(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (c, counts[c].sum()) for c in profiles
    )
    assert {row.cluster_id for row in rows} <= {0, 1, 2, 3}
    distances = squared_distances(
        profiles, {row.product_category: row.cluster_id for row in rows}
    )
    assert {
        row.product_category: row.squared_distance for row in rows
    } == pytest.approx(distances)
    assert sum(distances.values()) <= sum(
        squared_distances(profiles, peak_quarters).values()
    )


def test_clustering_separates_peak_hours_within_same_quarter_day(spark):
    hour_by_category = {"bread": 7, "milk": 7, "tea": 10, "cake": 10}
    rows = [
        order(hour * HOUR, product_category=category)
        for category, hour in hour_by_category.items()
    ] * 20
    clustering = cluster_profiles(make_df(spark, LANDED_ORDER, rows))
    assignments = dict(values(clustering.members, "product_category", "cluster_id"))
    assert (
        assignments["bread"]
        == assignments["milk"]
        != assignments["tea"]
        == assignments["cake"]
    )
    assert clustering.mean_profiles[assignments["tea"]][10] == 1


def split_category_training_data(data_dir):
    rows = [
        row for row in read_rows(data_dir, "order_events") if row["product"] is not None
    ]
    train_rows, inference_rows = [], []
    for row in rows:
        is_train_row = row["product_category"] is not None and row[
            "received_at"
        ] < datetime(2024, 3, 10)
        (train_rows if is_train_row else inference_rows).append(row)
    return train_rows, inference_rows


def test_every_inference_product_gets_a_category_seen_in_training(spark, data_dir):
    train_rows, inference_rows = split_category_training_data(data_dir)
    known_products = {row["product"] for row in train_rows}
    rows = estimates.product_category_prediction(spark, data_dir).collect()
    expected_products = {
        (row["product"], row["product"] not in known_products) for row in inference_rows
    }
    assert sorted(row[:2] for row in rows) == sorted(expected_products)
    assert {row.predicted_category for row in rows} <= {
        r["product_category"] for r in train_rows
    }


def test_category_predictions_meet_accuracy_thresholds_on_held_out_orders(
    spark, shop_data
):
    landed_df = spark.read.parquet(f"{shop_data}/order_events.parquet")
    result = categorize_products(landed_df, datetime(2024, 3, 10))
    predictions = {row.product: row for row in result.predictions.collect()}
    matches_by_is_new = {False: [], True: []}
    for row in split_category_training_data(shop_data)[1]:
        if row["product_category"] is not None:
            prediction = predictions[row["product"]]
            matches_by_is_new[prediction.is_new].append(
                prediction.predicted_category == row["product_category"]
            )
    overall_accuracy = np.mean(matches_by_is_new[False] + matches_by_is_new[True])
    new_product_accuracy = np.mean(matches_by_is_new[True])
    assert overall_accuracy >= 0.9 and new_product_accuracy >= 0.85
    assert tuple(result.accuracy().first()) == pytest.approx(
        (overall_accuracy, new_product_accuracy)
    )


def test_held_out_labels_do_not_leak_into_predictions(spark):
    rows = [
        order(-1, product="Red Kettle 1", product_category="Kitchen"),
        *[order(-1, product="Red Tent 2", product_category="Camping")] * 2,
        *[order(0, product="Blue Kettle 3", product_category="Leak")] * 9,
        *[order(0, product="Red Kettle 1", product_category="Leak")] * 9,
        order(-1, product="12345", product_category=None),
    ]
    result = categorize_products(
        make_df(spark, LANDED_ORDER, rows), train_before=time_at(0)
    )
    assert values(result.predictions) == [
        ("12345", True, "Camping"),
        ("Blue Kettle 3", True, "Kitchen"),
        ("Red Kettle 1", False, "Kitchen"),
    ]


def test_recovery_returns_exactly_the_orders_missing_only_category(spark, data_dir):
    other_cols = [name for name in LANDED_ORDER.names if name != "product_category"]
    landed_rows = read_rows(data_dir, "order_events")
    uncategorized_rows = [row for row in landed_rows if row["product_category"] is None]
    expected = [
        fields
        for fields in map(itemgetter(*other_cols), uncategorized_rows)
        if None not in fields
    ]
    assert values(uncategorized_order_recovery(spark, data_dir), *other_cols) == sorted(
        expected
    )


def test_imputation_recovers_masked_categories(spark, shop_data):
    orders = list({row["order_id"]: row for row in read_orders(shop_data)}.values())
    masked_categories = {
        row["order_id"]: row.pop("product_category") for row in orders[::10]
    }
    imputed_df = impute_missing_categories(make_df(spark, LANDED_ORDER, orders))
    recovered = set(values(imputed_df, "order_id", "product_category"))
    assert len(recovered & masked_categories.items()) >= 0.9 * len(masked_categories)


def test_every_stored_window_gets_a_finite_score(spark, data_dir):
    scores = values(estimates.window_anomaly_scores(spark, data_dir), "anomaly_score")
    assert len(scores) == len(read_rows(data_dir, "stored_metrics"))
    assert all(0 <= score < float("inf") for score in scores)


def test_anomaly_baseline_depends_on_time_of_day(spark):
    night_rows = [
        make_metric(3 * HOUR + 30 * n, revenue=f"{10 + n % 5}") for n in range(60)
    ]
    evening_rows = [
        make_metric(18 * HOUR + 30 * n, revenue=f"{900 + 9 * n}") for n in range(60)
    ]
    anomalous_rows = [
        make_metric(DAY + 3 * HOUR, revenue="1000"),
        make_metric(DAY + 18 * HOUR, revenue="1000", **{VOLUME: 500}),
    ]
    refund_rows = [make_metric(2 * DAY + 3 * HOUR, revenue="-12")]
    sparse_rows = [
        make_metric(9 * HOUR, revenue="100"),
        make_metric(0, "B", revenue="100"),
    ]
    scored_df = score_windows(
        make_df(
            spark,
            METRICS,
            night_rows + evening_rows + anomalous_rows + refund_rows + sparse_rows,
        )
    )

    assert values(scored_df.filter("is_anomaly"), "window_start", "main_measure") == [
        (time_at(DAY + 3 * HOUR), "revenue"),
        (time_at(DAY + 18 * HOUR), "order_volume"),
    ]
    baselines = values(
        scored_df.filter(scored_df.revenue == Decimal(100)),
        "product_category",
        "baseline",
    )
    assert baselines == [("A", "category"), ("B", "all")]


def test_clipping_stops_once_all_categories_converge(spark, monkeypatch):
    moments_spy = Mock(wraps=robust_value._moments)
    monkeypatch.setattr(robust_value, "_moments", moments_spy)
    orders = [*[order()] * 20, order(amount="900.00"), order(product_category="B")]
    result_df = compute_clipped_order_stats(make_df(spark, LANDED_ORDER, orders))
    assert values(result_df, "product_category", "kept_orders") == [("A", 20), ("B", 1)]
    assert moments_spy.call_count == 2
