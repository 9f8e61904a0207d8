"""Generalized suffix array construction using distributed prefix doubling.

The input has one row per sequence: ``doc_id``, ``start`` and ``symbols``, an array of non-negative
longs. A suffix is identified by its ``doc_id`` and ``position`` (``start`` plus its index). One
suffix is *earlier* than another if it sorts first by those two columns.

Each suffix accumulates lexicographic *names* (order-preserving ids) for its first 1, 2, 4, ...
symbols, so name lists sort in the same order as the suffixes. A suffix is resolved, and excluded
from further sorting, once its last name is unique or covers the whole suffix (Dementiev et al.,
"Better External Memory Suffix Array Construction", 2008). A long repeat therefore adds passes only
over the sequences that contain it.

Names and ranks are not dense: they come from ``monotonically_increasing_id``, with the sorted
partition's id in the upper bits and the row number in the lower 33 bits.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.operators.joins import lookup_join
from ordertide.scratch import release, releasing, materialize_as_parquet

_ROW_BITS = 33
# Rank range scanned per task in each pass: 262,144 entries, then 256 partitions, then all entries.
_STRETCH_SHIFTS = (18, _ROW_BITS + 8, 63)
_SCAN_SCHEMA = (
    "rank long, doc_id long, position int, lcp int, match int, is_open boolean"
)


class SuffixArray(NamedTuple):
    suffixes: DataFrame
    """Every suffix's ``doc_id``, ``position``, ``length`` and ``names``."""
    entries: DataFrame
    """Each distinct suffix's ``rank``, its earliest ``doc_id`` and ``position``, and the ``lcp``
    (longest common prefix) with the rank before."""


def build_suffix_array(sequences: DataFrame) -> SuffixArray:
    """Run prefix doubling until all suffixes are resolved, then compute LCPs of adjacent ranks."""
    length = F.col("size") - F.col("pos")
    suffixes = sequences.select(
        "doc_id", "start", F.size("symbols").alias("size"), F.posexplode("symbols")
    ).select(
        "doc_id",
        "start",
        (F.col("start") + F.col("pos")).alias("position"),
        length.alias("length"),
        F.array("col").alias("names"),
        (length > 1).alias("is_tied"),
    )
    passes = [_with_following(suffixes, span=1)]
    while not passes[-1].filter("is_tied").isEmpty():
        span = 2 ** len(passes)
        with releasing() as keep:
            passes.append(_with_following(_rank_prefixes(passes[-1], span), span))
            keep(passes[-1])

    resolved = reduce(DataFrame.union, passes).filter(~F.col("is_needed"))
    suffixes = materialize_as_parquet(
        resolved.select("doc_id", "position", "length", "names"), "suffixes"
    )
    release(*passes)

    earliest = F.min(F.struct("doc_id", "position", "length")).alias("earliest")
    sorted_suffixes = suffixes.groupBy("names").agg(earliest).orderBy("names")
    rank = F.monotonically_increasing_id().alias("rank")
    ranked = materialize_as_parquet(
        sorted_suffixes.select(rank, "earliest.*", "names"), "ranks"
    )
    adjacent_pairs = materialize_as_parquet(
        _pair_adjacent_suffixes(ranked), "neighbours"
    )
    entries = materialize_as_parquet(
        _compute_lcp(adjacent_pairs, suffixes, len(passes) - 1), "entries"
    )
    release(ranked, adjacent_pairs)
    return SuffixArray(suffixes, entries)


def find_longest_earlier_matches(suffix_array: SuffixArray) -> DataFrame:
    """Find the longest prefix that each suffix shares with an earlier suffix.

    Returns ``doc_id``, ``position`` and ``match`` for suffixes with a non-empty match. ``match`` is
    the depth of the innermost enclosing LCP interval that contains an earlier suffix. Each task
    resolves the entries that have an earlier suffix on both sides within its rank range. The few
    remaining entries, whose intervals may extend further, are rescanned in a wider range.
    """
    duplicates = suffix_array.suffixes.join(
        suffix_array.entries, ["doc_id", "position"], "left_anti"
    )
    match_dfs = [
        duplicates.select("doc_id", "position", F.col("length").alias("match"))
    ]
    remaining = suffix_array.entries.withColumn("match", F.lit(0))
    for shift in _STRETCH_SHIFTS:
        by_rank_range = remaining.withColumn(
            "stretch", F.shiftright("rank", shift)
        ).groupBy("stretch")
        scanned = materialize_as_parquet(
            by_rank_range.applyInArrow(_scan_rank_range, _SCAN_SCHEMA), "intervals"
        )
        match_dfs.append(
            scanned.filter(~F.col("is_open")).select("doc_id", "position", "match")
        )
        remaining = scanned.filter("is_open")
    match_dfs.append(remaining.select("doc_id", "position", "match"))
    return reduce(DataFrame.union, match_dfs).filter(F.col("match") > 0)


def _with_following(suffixes: DataFrame, span: int) -> DataFrame:
    """Add the names of the suffix ``span`` positions ahead to each tied suffix, and materialize.

    A resolved suffix stays ``is_needed`` while a tied suffix precedes it in the same sequence.
    """
    sequence_window = Window.partitionBy("doc_id", "start").orderBy("position")
    columns = {
        "following": F.when(
            F.col("is_tied"), F.lead("names", span).over(sequence_window)
        ),
        "is_needed": F.bool_or("is_tied").over(sequence_window),
    }
    return materialize_as_parquet(suffixes.withColumns(columns), "prefixes")


def _rank_prefixes(suffixes: DataFrame, span: int) -> DataFrame:
    """Name the first ``span`` symbols of each tied suffix and return the suffixes still needed.

    Only distinct pairs of prefix halves are sorted, so even a very common prefix sorts as one row.
    """
    prefix_keys = ["leading", "following"]
    tied = suffixes.filter("is_tied").withColumn("leading", F.element_at("names", -1))
    prefixes = tied.groupBy(*prefix_keys).count().orderBy(*prefix_keys)
    named = lookup_join(
        tied, prefixes.withColumn("name", F.monotonically_increasing_id()), prefix_keys
    )
    named = named.withColumns(
        {
            "names": F.array_append("names", F.col("name")),
            "is_tied": (F.col("count") > 1) & (F.col("length") > span),
        }
    )
    return named.select(*suffixes.columns).union(
        suffixes.filter("is_needed AND NOT is_tied")
    )


def _pair_adjacent_suffixes(ranked: DataFrame) -> DataFrame:
    """Pair each suffix with its predecessor in rank order, with the shorter length as ``limit``.

    ``lcp`` is initialized to its highest set bit: the prefix length of their last shared name.
    """
    partition = F.shiftright("rank", _ROW_BITS).alias("partition")
    rank_ranges = ranked.groupBy(partition).agg(
        F.min("rank").alias("rank"), F.max("rank").alias("last")
    )
    boundaries = rank_ranges.select(
        "rank", F.lag("last").over(Window.orderBy("partition")).alias("across")
    )
    other = F.struct("doc_id", "position", "length", "names").alias("other")
    shared_name_count = F.size(
        F.filter("names", lambda name, level: name == F.get("other.names", level))
    )
    return (
        ranked.join(F.broadcast(boundaries), "rank", "left")
        .withColumn("previous", F.coalesce("across", F.col("rank") - 1))
        .join(ranked.select(F.col("rank").alias("previous"), other), "previous", "left")
        .select(
            "rank",
            "doc_id",
            "position",
            F.col("other.doc_id").alias("other_id"),
            F.col("other.position").alias("other_position"),
            F.least("length", F.coalesce("other.length", F.lit(0))).alias("limit"),
            F.pow(2, shared_name_count - 1).cast("int").alias("lcp"),
        )
    )


def _compute_lcp(
    adjacent_pairs: DataFrame, suffixes: DataFrame, num_doublings: int
) -> DataFrame:
    """Compute the remaining bits of each LCP length, highest first, by comparing prefix names.

    Adjacent suffixes differ in the name from the last doubling, so the highest bit of their LCP is
    below that level.
    """
    pending = adjacent_pairs
    active = pending.limit(0)
    for level in reversed(range(num_doublings - 1)):
        span = 2**level
        is_eligible = (F.col("lcp") > span) & (F.col("lcp") + span <= F.col("limit"))
        active = active.unionByName(pending.filter(is_eligible))
        pending = pending.filter(~is_eligible)
        names = suffixes.select(
            "doc_id", "position", F.get("names", level).alias("name")
        ).dropna()
        for id_col, position_col in (
            ("doc_id", "position"),
            ("other_id", "other_position"),
        ):
            active = active.withColumn("at", F.col(position_col) + F.col("lcp"))
            active = active.join(
                names.toDF(id_col, "at", f"{id_col}_name"), [id_col, "at"], "left"
            )
        extended_lcp = F.col("lcp") + span
        can_extend = (F.col("doc_id_name") == F.col("other_id_name")) & (
            extended_lcp <= F.col("limit")
        )
        active = active.withColumn(
            "lcp", F.when(can_extend, extended_lcp).otherwise(F.col("lcp"))
        )
        active = active.select(*pending.columns)
    return active.unionByName(pending).select("rank", "doc_id", "position", "lcp")


def _scan_rank_range(entries: pa.Table) -> pa.Table:
    entries = entries.sort_by("rank")
    position_ranks = np.argsort(
        np.lexsort((entries["position"].to_numpy(), entries["doc_id"].to_numpy()))
    )
    lcps = entries["lcp"].to_numpy().copy()
    left = np.fromiter(_lcp_with_earlier_suffixes(position_ranks, lcps), np.int32)
    right = np.fromiter(
        _lcp_with_earlier_suffixes(position_ranks[::-1], np.roll(lcps, -1)[::-1]),
        np.int32,
    )[::-1]
    is_open = (left < 0) | (right < 0)

    # The first and last entries of a range are always open (unresolved). Open entries become
    # adjacent once the resolved ones are filtered out, so recompute the LCPs between them.
    open_indices = np.flatnonzero(is_open)
    lcps[open_indices] = np.minimum.reduceat(lcps, np.append(0, open_indices[:-1] + 1))
    updated_columns = {
        "lcp": lcps,
        "match": np.maximum.reduce([entries["match"].to_numpy(), left, right]),
    }
    key_columns = {name: entries[name] for name in ("rank", "doc_id", "position")}
    return pa.table(key_columns | updated_columns | {"is_open": is_open})


def _lcp_with_earlier_suffixes(
    position_ranks: np.ndarray, lcps: np.ndarray
) -> Iterator[int]:
    """Yield each entry's LCP with the nearest earlier suffix to its left, or -1 if none exists."""
    stack = []
    for position_rank, lcp in zip(position_ranks.tolist(), lcps.tolist()):
        while stack and stack[-1][0] > position_rank:
            lcp = min(lcp, stack.pop()[1])
        yield lcp if stack else -1
        stack.append((position_rank, lcp))
