"""Process the backlog of a stopped consumer of the order log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.clock import utc_now
from ordertide.operators.digest import digest_log
from ordertide.operators.joins import lookup_join
from ordertide.operators.messages import log_orders
from ordertide.operators.metrics import recompute_keys
from ordertide.operators.offsets import (
    PARTITION_KEY,
    get_committed_offsets,
    get_retained_offset_ranges,
)
from ordertide.operators.orders import with_tumbling_window
from ordertide.plans.coverage import Coverage, log_start, report_coverage
from ordertide.schemas import OFFSET_COMMIT
from ordertide.scratch import materialize
from ordertide.session import run_concurrently
from ordertide.sources.layout import Layout
from ordertide.sources.log import read_log
from ordertide.sources.store import MetricsStore
from ordertide.sources.table import DailyTable

_COMMITS_LAYOUT = Layout(OFFSET_COMMIT, "committed_at")


def catch_up(
    spark: SparkSession,
    source: str,
    topic: str,
    group: str,
    commits: DataFrame,
    store: MetricsStore,
    positions_folder: str,
) -> Coverage | None:
    """Recompute the metric rows affected by the group's unconsumed orders, then commit offsets.

    ``commits`` holds the stopped consumer's offset commits; this job stores its own in
    ``positions_folder``. Rows are recomputed from all their orders, consumed or not, and offsets
    are committed last, so a failed run is safe to retry. With no backlog, the job writes nothing
    and returns ``None``.

    Unconsumed records are decoded first, and only their keys are aggregated. Recomputed rows that
    predate the start of the log may be missing expired orders, and are reported.
    """
    commits_table = DailyTable(spark, positions_folder, _COMMITS_LAYOUT)
    commits = commits.unionByName(commits_table.read())
    records = read_log(spark, source, topic)

    backlog = materialize(_compute_backlog(records, commits, group))
    lagging_partitions = backlog.filter(F.col("next_offset") < F.col("end_offset"))
    if lagging_partitions.isEmpty():
        return

    offset = F.col("record_offset")
    bounded_records = lookup_join(records, backlog, PARTITION_KEY).filter(
        offset < F.col("end_offset")
    )
    unconsumed = digest_log(bounded_records.filter(offset >= F.col("next_offset")))
    consumed_orders = with_tumbling_window(
        log_orders(bounded_records.filter(offset < F.col("next_offset")))
    )
    orders = unconsumed.orders.union(consumed_orders.select(*unconsumed.orders.columns))
    metrics = materialize(recompute_keys(orders, unconsumed.orders))
    run_concurrently(
        spark,
        lambda: store.replace_keys(metrics),
        lambda: store.quarantine.messages.upsert(unconsumed.rejected),
    )
    commits_table.append(_build_end_offset_commits(lagging_partitions, commits, group))
    return report_coverage(
        log_start(records), metrics, "were rebuilt from what is left"
    )


def _compute_backlog(records: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Return the group's ``next_offset`` and this run's ``end_offset`` for each partition."""
    committed_offsets = get_committed_offsets(
        commits.filter(F.col("consumer_group") == group)
    )
    resume_offset = F.coalesce("next_offset", "start_offset").alias("next_offset")
    return (
        get_retained_offset_ranges(records)
        .join(committed_offsets, list(PARTITION_KEY), "left")
        .select(*PARTITION_KEY, resume_offset, "end_offset")
    )


def _build_end_offset_commits(
    backlog: DataFrame, commits: DataFrame, group: str
) -> DataFrame:
    """Build one end-offset commit per partition, with IDs greater than all existing ones."""
    max_commit_id = commits.agg(F.coalesce(F.max("commit_id"), F.lit(0))).scalar()
    return backlog.select(
        (max_commit_id + 1 + F.col("record_partition")).alias("commit_id"),
        F.lit(group).alias("consumer_group"),
        *PARTITION_KEY,
        F.col("end_offset").alias("next_offset"),
        utc_now().alias("committed_at"),
    )
