"""Queries that rebuild all or part of the metrics table and identify rows that need reprocessing."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ordertide.analytics.table_health import reconcile
from ordertide.operators.messages import log_orders
from ordertide.operators.orders import with_tumbling_window
from ordertide.plans.catch_up import catch_up
from ordertide.plans.late_repair import repair_late_orders, store_on_time_orders
from ordertide.plans.rebuild import rebuild_from_log, summarize_orders
from ordertide.plans.refile import (
    impute_missing_categories,
    normalize_category_spellings,
)
from ordertide.plans.replay import replay
from ordertide.queries._inputs import (
    LOAD_TIME,
    copy_stored_metrics,
    read_landed_orders,
    get_log_path,
    read_stored_metrics,
)
from ordertide.schemas import KEY
from ordertide.scratch import new_scratch_path
from ordertide.sources.dataset import Dataset
from ordertide.sources.log import ORDER_TOPIC, read_log
from ordertide.sources.store import MetricsStore, Quarantine


def order_log_to_metrics_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full metrics table from the retained log in a single batch run."""
    store = MetricsStore.in_folder(spark, new_scratch_path(spark, "metrics"))
    rebuild_from_log(spark, get_log_path(spark, data_dir), ORDER_TOPIC, store)
    return store.table.read()


def order_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay one day of the log, from 2024-03-02 18:00:40, into a copy of the stored table."""
    store = MetricsStore.in_folder(spark, copy_stored_metrics(spark, data_dir))
    replay(
        spark,
        get_log_path(spark, data_dir),
        ORDER_TOPIC,
        store,
        start=datetime(2024, 3, 2, 18, 0, 40),
        end=datetime(2024, 3, 3, 18, 1, 10),
        loaded_at=LOAD_TIME,
    )
    return store.table.read()


def metrics_catch_up_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully recompute metric rows affected by records the ``metrics_writer`` group hasn't consumed."""
    store = MetricsStore.in_folder(spark, new_scratch_path(spark, "metrics"))
    catch_up(
        spark,
        get_log_path(spark, data_dir),
        ORDER_TOPIC,
        group="metrics_writer",
        commits=Dataset(spark, data_dir).read("offset_commits"),
        store=store,
        positions_folder=new_scratch_path(spark, "positions"),
    )
    return store.table.read()


def late_order_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late orders into a table built from on-time orders and return the affected rows."""
    store = MetricsStore.in_folder(spark, new_scratch_path(spark, "metrics"))
    store_on_time_orders(read_landed_orders(spark, data_dir), store)
    late_counts = repair_late_orders(read_landed_orders(spark, data_dir), store)
    return store.table.read().join(late_counts, list(KEY))


def metrics_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored rows for 2024-03-02 and 2024-03-03 with the log to find what needs a replay."""
    orders = with_tumbling_window(
        log_orders(read_log(spark, get_log_path(spark, data_dir), ORDER_TOPIC))
    )
    return reconcile(
        read_stored_metrics(spark, data_dir),
        orders,
        datetime(2024, 3, 2),
        datetime(2024, 3, 4),
    )


def metrics_unified_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metrics table after normalizing each category to its most common spelling."""
    quarantine = Quarantine(spark, new_scratch_path(spark, "quarantine"))
    return summarize_orders(
        normalize_category_spellings(read_landed_orders(spark, data_dir)),
        quarantine,
        LOAD_TIME,
    )


def uncategorized_order_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute categories for orders rejected only for a missing category, so they can be resent."""
    return impute_missing_categories(read_landed_orders(spark, data_dir))
