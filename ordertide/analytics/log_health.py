"""Health checks for the order log and its consumers. None of them reads message payloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.operators.joins import lookup_join
from ordertide.operators.offsets import PARTITION_KEY, get_committed_offsets
from ordertide.operators.running import pair_consecutive_items

_BLOCK_BITS = 17


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return the missing offset ranges between each partition's retained records.

    Large partitions are processed in blocks of 131,072 offsets.
    """
    previous = F.col("before")
    current = F.col("after")
    pairs_df = pair_consecutive_items(
        records,
        series=PARTITION_KEY,
        block=F.shiftright("record_offset", _BLOCK_BITS),
        item=F.struct("record_offset", "record_time"),
    )
    return pairs_df.filter(current.record_offset - 1 > previous.record_offset).select(
        *PARTITION_KEY,
        (previous.record_offset + 1).alias("first_missing"),
        (current.record_offset - 1).alias("last_missing"),
        (current.record_offset - previous.record_offset - 1).alias("missing_records"),
        previous.record_time.alias("time_before"),
        current.record_time.alias("time_after"),
    )


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each consumer group's lag for every partition of the topics it consumes.

    Lag is a record count rather than an offset difference, since offsets have gaps. A committed
    offset is ``out_of_range`` if it has expired or is past the end of its partition.
    """
    offset = F.col("record_offset")
    committed_offset = F.col("next_offset")
    committed_offsets_df = get_committed_offsets(commits)
    assignments_df = (
        committed_offsets_df.select("consumer_group", "topic")
        .distinct()
        .join(records.select(*PARTITION_KEY).distinct(), "topic")
        .join(committed_offsets_df, ["consumer_group", *PARTITION_KEY], "left")
    )
    is_unread = committed_offset.isNull() | (offset >= committed_offset)
    is_in_range = committed_offset.between(F.min(offset), F.max(offset) + 1)
    return (
        lookup_join(
            records.select(*PARTITION_KEY, offset, "record_time"),
            assignments_df,
            PARTITION_KEY,
        )
        .groupBy("consumer_group", *PARTITION_KEY, committed_offset)
        .agg(
            (F.max(offset) + 1).alias("end_offset"),
            F.count_if(is_unread).alias("unread_records"),
            F.min(F.when(is_unread, F.col("record_time"))).alias("oldest_unread"),
            (committed_offset.isNotNull() & ~is_in_range).alias("out_of_range"),
        )
    )


def find_offset_rewinds(commits: DataFrame) -> DataFrame:
    """Return the commits that rewound a consumer group's offset, causing it to reread records."""
    group_partition_key = ["consumer_group", *PARTITION_KEY]
    previous = F.col("before")
    current = F.col("after")
    pairs_df = pair_consecutive_items(
        commits,
        group_partition_key,
        block=F.shiftright("commit_id", _BLOCK_BITS),
        item=F.struct("commit_id", "next_offset", "committed_at"),
    )
    return pairs_df.filter(current.next_offset < previous.next_offset).select(
        "after.commit_id",
        *group_partition_key,
        "after.committed_at",
        previous.next_offset.alias("from_offset"),
        current.next_offset.alias("to_offset"),
        (previous.next_offset - current.next_offset).alias("rewound_offsets"),
    )
