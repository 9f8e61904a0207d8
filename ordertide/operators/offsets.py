"""Committed and retained offsets in the order log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTITION_KEY = ("topic", "record_partition")


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the last committed ``next_offset`` per group and partition, even after a rewind."""
    return commits.groupBy("consumer_group", *PARTITION_KEY).agg(
        F.max_by("next_offset", "commit_id").alias("next_offset")
    )


def get_retained_offset_ranges(records: DataFrame) -> DataFrame:
    """Return each partition's first retained offset and its exclusive ``end_offset``."""
    return records.groupBy(*PARTITION_KEY).agg(
        F.min("record_offset").alias("start_offset"),
        (F.max("record_offset") + 1).alias("end_offset"),
    )
