"""Cluster categories by their hourly sales profile.

Uses k-means, initialized by assigning each category to its peak part of the day. No iteration
increases the cost, so the result is never worse than that assignment and needs no random seed.
MLlib's k-means doesn't support this initialization. Each iteration is one aggregation, and only
the few cluster centers are collected to the driver.
"""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.arrays import array_sum
from ordertide.operators.profiles import HOURS_OF_DAY, compute_hourly_counts
from ordertide.scratch import materialize

Profile = list[float]

_MAX_ITERATIONS = 25
_MIN_IMPROVEMENT = 0.005


@dataclass(frozen=True)
class Clustering:
    members: DataFrame
    """Per category: ``order_volume``, ``cluster_id`` and ``squared_distance`` to its center."""
    mean_profiles: dict[int, Profile]
    """The center (unweighted mean profile) of each cluster."""


def cluster_profiles(
    orders: DataFrame, groups: int = 4, min_orders: int = 20
) -> Clustering:
    """Cluster the categories with at least ``min_orders`` by their 24 hourly shares of orders."""
    if not 1 <= groups <= len(HOURS_OF_DAY):
        raise ValueError(f"there can be 1 to 24 groups, not {groups}")
    volume = F.col("order_volume")
    profiles_df = materialize(
        compute_hourly_counts(orders)
        .filter(volume >= min_orders)
        .withColumn("profile", F.transform("counts", lambda count: count / volume))
    )
    cluster_id = _peak_day_part(groups)
    centers, cost = _compute_centers_and_cost(profiles_df, cluster_id)
    for _ in range(_MAX_ITERATIONS if cost else 0):
        cluster_id = _nearest_center(
            _seed_empty_clusters(profiles_df, list(centers.values()), groups)
        ).cluster_id
        previous_cost = cost
        centers, cost = _compute_centers_and_cost(profiles_df, cluster_id)
        if cost >= previous_cost * (1 - _MIN_IMPROVEMENT):
            break

    assigned_center = _profiles_literal(
        [centers.get(index) for index in range(groups)]
    )[F.col("cluster_id")]
    members_df = profiles_df.withColumn("cluster_id", cluster_id).select(
        "product_category",
        volume,
        "cluster_id",
        _squared_distance(assigned_center).alias("squared_distance"),
    )
    return Clustering(members_df, centers)


def _peak_day_part(num_parts: int) -> Column:
    def count_orders(part: Column) -> Column:
        num_hours = len(HOURS_OF_DAY)
        return array_sum(
            F.filter(
                "counts", lambda _, hour: F.floor(hour * num_parts / num_hours) == part
            )
        )

    totals = F.transform(F.sequence(F.lit(0), F.lit(num_parts - 1)), count_orders)
    return (F.array_position(totals, F.array_max(totals)) - 1).cast("int")


def _compute_centers_and_cost(
    profiles_df: DataFrame, cluster_id: Column
) -> tuple[dict[int, Profile], float]:
    """Return each cluster's center and the total within-cluster sum of squares."""
    hourly_stats = (
        profiles_df.select(cluster_id.alias("cluster_id"), "profile")
        .select("cluster_id", F.posexplode("profile").alias("hour", "share"))
        .groupBy("cluster_id", "hour")
        .agg(
            F.avg("share").alias("mean"),
            (F.var_pop("share") * F.count("*")).alias("squares"),
        )
        .collect()
    )
    centers: dict[int, Profile] = {}
    for row in sorted(hourly_stats):
        centers.setdefault(row.cluster_id, []).append(row.mean)
    return centers, sum(row.squares for row in hourly_stats)


def _seed_empty_clusters(
    profiles_df: DataFrame, centers: list[Profile], num_clusters: int
) -> list[Profile]:
    """Seed each empty cluster with the profile farthest from its nearest existing center."""
    while len(centers) < num_clusters:
        farthest_profile = F.max(
            F.struct(_nearest_center(centers).distance, "profile")
        ).profile
        centers = [*centers, profiles_df.agg(farthest_profile).first()[0]]
    return centers


def _nearest_center(centers: list[Profile]) -> Column:
    """Return the squared ``distance`` to a profile's nearest center, and its ``cluster_id``."""

    def build_candidate(center: Column, index: Column) -> Column:
        return F.struct(
            _squared_distance(center).alias("distance"), index.alias("cluster_id")
        )

    return F.array_min(F.transform(_profiles_literal(centers), build_candidate))


def _squared_distance(center: Column) -> Column:
    squared_diffs = F.zip_with(
        "profile", center, lambda share, mean: (share - mean) ** 2
    )
    return array_sum(squared_diffs, "double")


def _profiles_literal(profiles: list[Profile | None]) -> Column:
    return F.from_json(F.lit(json.dumps(profiles)), "array<array<double>>")
