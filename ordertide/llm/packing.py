"""Best-fit decreasing bin packing of document pieces into training sequences.

Pieces are placed longest first, each in the open sequence with the least remaining capacity that
fits it, found with a segment tree (Ding et al., "Fewer Truncations Improve Language Modeling",
2024). Pieces of equal length are interchangeable, so the packing plan for the whole corpus is
computed from a histogram of piece lengths. The plan's size depends only on the capacity. Spark then
ranks the pieces within each length and joins them to the plan.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.corpus import hash_partition_id, get_partition_count
from ordertide.scratch import materialize_as_parquet

_PIECES_PER_BUCKET = 100_000
_BUCKETS_PER_TASK = 4


class Placement(NamedTuple):
    """Assigns pieces ``first_rank:end_rank`` of a length to consecutive sequences at ``offset``."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


class OpenSequences:
    """Runs of consecutive sequences, indexed by remaining capacity in a max segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._runs: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, sequences: range) -> None:
        if free_space and sequences:
            self._runs[free_space].append(sequences)
            self._refresh(free_space)

    def pop_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fit run for ``length`` with its free space, or ``None`` if no run fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._leaves
        sequences = self._runs[free_space].pop()
        self._refresh(free_space)
        return free_space, sequences

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def plan_best_fit(counts: Mapping[int, int], capacity: int) -> Iterator[Placement]:
    """Yield best-fit decreasing placements for ``counts[length]`` pieces of each length.

    A sequence that receives a piece remains the best fit for pieces of that length until it runs
    out of space, so a whole run of sequences can be filled in one step.
    """
    open_sequences = OpenSequences(capacity)
    next_sequence_id = 0
    for length in sorted(counts, reverse=True):
        rank = 0
        while n_unplaced := counts[length] - rank:
            if best_fit := open_sequences.pop_tightest(length):
                free_space, sequences = best_fit
            else:
                free_space = capacity
                sequences = range(next_sequence_id, next_sequence_id + n_unplaced)
            per_sequence = min(free_space // length, n_unplaced)
            filled = sequences[: n_unplaced // per_sequence]
            if best_fit:
                open_sequences.add(free_space, sequences[len(filled) :])
            else:
                next_sequence_id = filled.stop
            open_sequences.add(free_space - per_sequence * length, filled)
            end_rank = rank + per_sequence * len(filled)
            yield Placement(
                length,
                rank,
                end_rank,
                filled.start,
                per_sequence,
                capacity - free_space,
            )
            rank = end_rank


def pack_best_fit(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign each piece a 0-based ``sequence_id`` and an ``offset`` within it, leaving no gaps.

    Expects ``doc_id``, ``piece`` and ``length``, as returned by
    :func:`~ordertide.llm.pieces.tokenize_into_pieces`. Other columns are preserved, but existing
    ``sequence_id`` and ``offset`` columns are replaced. Every row is packed, including duplicates,
    with ties broken by ``doc_id`` and ``piece``. Raises ``ValueError`` if a length is null or not
    between 1 and ``capacity``. Empty input returns no rows.
    """
    spark = pieces.sparkSession
    pieces = materialize_as_parquet(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    columns = np.array(list(plan_best_fit(counts, capacity)), np.int64).reshape(-1, 6).T
    plan = spark.createDataFrame(pa.table(dict(zip(Placement._fields, columns))))

    ranked = _rank_within_length(pieces, counts)
    rank = ranked["rank"]
    join_condition = [
        ranked.length == plan.length,
        rank >= plan.first_rank,
        rank < plan.end_rank,
    ]
    relative_rank = rank - plan.first_rank
    sequence_id = plan.first_sequence + F.call_function(
        "div", relative_rank, plan.per_sequence
    )
    offset = plan["offset"] + relative_rank % plan.per_sequence * plan.length
    placed = ranked.join(F.broadcast(plan), join_condition)
    return placed.select(
        "row.*", sequence_id.alias("sequence_id"), offset.alias("offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and each document's offset."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _rank_within_length(pieces: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Return ``row``, ``length`` and the 0-based ``rank`` of each piece within its length.

    Frequent lengths are salted across several hash buckets to avoid skew.
    """
    spark = pieces.sparkSession
    n_pieces = sum(counts.values())
    total_buckets = _BUCKETS_PER_TASK * get_partition_count(
        spark, n_pieces, _BUCKETS_PER_TASK * _PIECES_PER_BUCKET
    )
    lengths, piece_counts = np.array(list(counts.items()), np.int64).reshape(-1, 2).T
    bucket_counts = np.ceil(piece_counts / max(n_pieces, 1) * total_buckets).astype(
        np.int64
    )
    buckets_by_length = spark.createDataFrame(
        pa.table({"length": lengths, "lanes": bucket_counts})
    )

    bucketed = (
        pieces.select("doc_id", "piece", "length", F.struct("*").alias("row"))
        .join(F.broadcast(buckets_by_length), "length")
        .withColumn("lane", hash_partition_id(F.col("lanes"), "doc_id", "piece"))
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_offsets = bucketed.groupBy("length", "lane").count()
    bucket_offsets = bucket_offsets.select(
        "length", "lane", (running_count - F.col("count")).alias("first")
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("doc_id", "piece")
    )
    return bucketed.join(bucket_offsets, ["length", "lane"]).select(
        "row", "length", (F.col("first") + rank_in_bucket - 1).alias("rank")
    )
