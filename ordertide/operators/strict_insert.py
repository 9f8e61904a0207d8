"""Strict inserts under the primary key constraint: loads commit or fail atomically, in order.

A load's outcome depends on earlier outcomes, since only committed loads insert keys. Instead of
evaluating loads sequentially, all order-independent checks run at once. The remaining conflicts,
between loads that insert the same new key, are resolved iteratively. A "claim" is a pair of a load
and a key that it tries to insert.
"""

from collections import defaultdict
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertide.operators.constraints import is_valid
from ordertide.operators.joins import lookup_join
from ordertide.schemas import KEY, METRICS
from ordertide.scratch import materialize, release

COMMITTED = "committed"


def compute_insert_outcomes(
    staged: DataFrame,
    stored: DataFrame,
    limits: StructType = METRICS,
    loads_per_walk: int = 8192,
) -> DataFrame:
    """Return one row per load with ``load_id``, ``row_count`` and ``outcome``.

    Outcomes, in order of precedence, are ``invalid_row``, ``repeated_key``, ``key_exists``
    (already stored, or inserted by an earlier committed load) and ``committed``.
    """
    load_keys = materialize(
        staged.groupBy("load_id", *KEY).agg(
            F.count("*").alias("copies"), F.bool_and(is_valid(limits)).alias("valid")
        )
    )
    loads = materialize(_validate_loads(load_keys, stored))
    failed_loads = loads.where(F.col("failure").isNotNull()).select("load_id")
    claims = lookup_join(
        load_keys.select("load_id", *KEY), failed_loads, ["load_id"], "left_anti"
    )
    conflicts = _find_conflicting_loads(claims, loads_per_walk).withColumn(
        "beaten", F.lit("key_exists")
    )
    return loads.join(conflicts, "load_id", "left").select(
        "load_id",
        "row_count",
        F.coalesce("failure", "beaten", F.lit(COMMITTED)).alias("outcome"),
    )


def _validate_loads(load_keys: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each load's row count and any ``failure`` that is independent of other loads."""
    existing_keys = stored.select(*KEY).join(
        load_keys.select(*KEY).distinct(), list(KEY), "left_semi"
    )
    flagged_keys = lookup_join(
        load_keys, existing_keys.withColumn("stored", F.lit(True)), KEY, "left"
    )
    failure = (
        F.when(~F.bool_and("valid"), "invalid_row")
        .when(F.max("copies") > 1, "repeated_key")
        .when(F.bool_or("stored"), "key_exists")
    )
    return flagged_keys.groupBy("load_id").agg(
        F.sum("copies").alias("row_count"), failure.alias("failure")
    )


def _find_conflicting_loads(claims: DataFrame, loads_per_walk: int) -> DataFrame:
    """Return the loads that have a key conflict with an earlier committed load.

    Each pass splits the unresolved loads into batches and processes the batches in parallel, each
    in load order. Only loads that depend on an earlier batch are deferred to the next pass.
    """
    rejected_dfs = [claims.select("load_id").limit(0)]
    claims = _find_contested_claims(claims)
    while not claims.isEmpty():
        resolved = materialize(
            _resolve_conflicts(_sure_winners(claims, loads_per_walk), claims)
        )
        rejected_dfs.append(resolved.where("NOT commits").select("load_id"))
        previous_claims = claims
        claims = _find_contested_claims(
            lookup_join(claims, resolved, ["load_id"], "left_anti")
        )
        release(previous_claims)
    return reduce(DataFrame.union, rejected_dfs)


def _find_contested_claims(claims: DataFrame) -> DataFrame:
    """Return claims on keys shared by multiple loads, with each key's earliest as ``first_load``."""
    contested_keys = (
        claims.groupBy(*KEY)
        .agg(F.min("load_id").alias("first_load"), F.count("*").alias("loads"))
        .where(F.col("loads") > 1)
        .drop("loads")
    )
    return materialize(lookup_join(claims.select("load_id", *KEY), contested_keys, KEY))


def _resolve_conflicts(winners: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the winning loads and all loads that share a key with one, with a ``commits`` flag."""
    key_owners = lookup_join(claims, winners, ["load_id"], "left_semi").select(
        *KEY, F.col("load_id").alias("owner")
    )
    owns_all_keys = F.bool_and(F.col("load_id") == F.col("owner"))
    return (
        lookup_join(claims, key_owners, KEY)
        .groupBy("load_id")
        .agg(owns_all_keys.alias("commits"))
    )


def _sure_winners(claims: DataFrame, loads_per_walk: int) -> DataFrame:
    """Return the loads that commit regardless of the outcomes in earlier batches.

    Within a batch, keys claimed by the same loads are deduplicated into one conflict group, so the
    pandas input does not grow with the size of a load.
    """
    batch_id = F.expr(f"monotonically_increasing_id() div {loads_per_walk}")
    sorted_loads = claims.select("load_id").distinct().orderBy("load_id")
    batched_loads = sorted_loads.withColumn("stretch", batch_id)
    conflict_groups = (
        lookup_join(claims, batched_loads, ["load_id"])
        .groupBy("stretch", *KEY)
        .agg(
            F.sort_array(F.collect_list("load_id")).alias("loads"),
            (F.min("first_load") < F.min("load_id")).alias("has_earlier"),
        )
        .drop(*KEY)
        .distinct()
    )

    def find_batch_winners(pdf: pd.DataFrame) -> pd.DataFrame:
        groups_by_load = defaultdict(list)
        for group_id, load_ids in pdf["loads"].items():
            for load_id in load_ids:
                groups_by_load[load_id].append(group_id)
        winners = []
        committed_groups = set()
        unresolved_groups = set(pdf.index[pdf["has_earlier"]])
        for load_id, group_ids in sorted(groups_by_load.items()):
            if not committed_groups.isdisjoint(group_ids):
                continue
            if unresolved_groups.isdisjoint(group_ids):
                winners.append(load_id)
                committed_groups.update(group_ids)
            else:
                unresolved_groups.update(group_ids)
        return pd.DataFrame({"load_id": winners}, dtype="int64")

    return conflict_groups.groupBy("stretch").applyInPandas(
        find_batch_winners, "load_id long"
    )
