"""Expire old records from an archive of the order log."""

from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from ordertide.functions.clock import as_utc, in_time_range
from ordertide.sources.log import ARCHIVE, RETENTION_HOURS
from ordertide.sources.table import DailyTable, vacuum_replaced_folders


def expire_archive(
    spark: SparkSession,
    archive_folder: str,
    as_of: datetime,
    hours: int = RETENTION_HOURS,
) -> list[str]:
    """Apply :func:`expire` to an archive, and delete the expired files that this run wrote.

    Returns the subfolders that are no longer part of the archive but still on disk. They remain
    because a job never deletes files written by earlier runs.
    """
    if not DailyTable.exists(spark, archive_folder):
        raise FileNotFoundError(f"no archive in {archive_folder}")
    archive = DailyTable(spark, archive_folder, ARCHIVE)
    expire(archive, as_of, hours)
    vacuum_replaced_folders(archive_folder)
    return archive.obsolete_folders()


def expire(archive: DailyTable, as_of: datetime, hours: int = RETENTION_HOURS) -> None:
    """Remove the records sent more than ``hours`` before ``as_of`` from the archive.

    Fully expired daily partitions are dropped without being read, and only the cutoff day is
    rewritten. Both happen in one atomic commit, so an interrupted run loses no data.
    """
    if hours < 0:
        raise ValueError(f"retention can't be negative: {hours} hours")
    cutoff = as_utc(as_of) - timedelta(hours=hours)
    cutoff_day = cutoff.date().isoformat()
    is_retained = in_time_range("record_time", cutoff, None)

    expired_days = [day for day in archive.days() if day < cutoff_day]
    days_to_rewrite = (
        []
        if archive.read([cutoff_day]).filter(~is_retained).isEmpty()
        else [cutoff_day]
    )
    if expired_days or days_to_rewrite:
        archive.replace_days(
            archive.read(days_to_rewrite).filter(is_retained),
            expired_days + days_to_rewrite,
        )
