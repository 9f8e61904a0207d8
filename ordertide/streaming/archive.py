"""Archive the raw order log to a day-partitioned table for replay."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ordertide.functions.clock import DAY, floor_datetime
from ordertide.plans.retention import expire
from ordertide.sources.log import ARCHIVE, stream_log
from ordertide.sources.table import BatchId, DailyTable
from ordertide.streaming.runner import Job, Run


def archive_log(
    spark: SparkSession,
    source: str,
    topic: str,
    archive_folder: str,
    run: Run,
    retention_hours: int | None = None,
) -> Job:
    """Append each raw record of the topic to its day partition exactly once.

    The archive is as large as the log, so each record is compacted at most once. Because the table
    allows only one writer at a time, this job can enforce ``retention_hours`` itself, daily at
    midnight UTC.
    """
    archive = DailyTable(spark, archive_folder, ARCHIVE, merge_at=32, merges=1)
    last_expiry = None

    def write_batch(batch_df: DataFrame, batch: BatchId) -> None:
        nonlocal last_expiry
        archive.append(batch_df, batch)
        midnight = floor_datetime(datetime.now(UTC), DAY)
        if retention_hours is not None and midnight != last_expiry:
            expire(archive, midnight, retention_hours)
            last_expiry = midnight

    return Job(run, archive.read).start(
        "archive", stream_log(spark, source, topic), write_batch
    )
