"""Build a globally sorted index of web captures with an external merge sort.

Each task sorts its captures into runs and splits them at sampled range bounds. The slices are
shuffled by key range and merged with a loser tree. Sort keys are unique, so a heavily skewed URL
is spread across several ranges, even if its captures are identical.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ordertide.llm import arrays, urls
from ordertide.llm.corpus import (
    hash_partition_id,
    get_partition_count,
    use_small_batches,
)
from ordertide.operators.joins import lookup_join
from ordertide.scratch import release, materialize_as_parquet

_SAMPLES_PER_RANGE = 8


def build_capture_index(captures: DataFrame, range_rows: int = 250_000) -> DataFrame:
    """Add ``url_key`` and the zero-based index ``position`` and ``capture_number`` to captures.

    The index is ordered by URL key, ``captured_at`` and ``page_id``, with nulls first.
    ``capture_number`` counts the preceding captures with the same key. Every row gets a unique
    position, including duplicates. Input columns with those three names are replaced and all
    others are preserved. A task merges about ``range_rows`` captures at a time. Empty input
    returns no rows.
    """
    use_small_batches(captures.sparkSession)
    df = captures.drop("position", "capture_number")
    df = df.withColumn("url_key", urls.to_surt_key(F.col("url")))
    keyed = df.select(_sort_key().alias("key"), F.struct("*").alias("row"))
    keyed = materialize_as_parquet(keyed, "captures")
    bounds = captures.sparkSession.sparkContext.broadcast(
        _sample_range_bounds(keyed, range_rows)
    )

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run = batch.sort_by("key")
            range_ids = np.array(
                [bisect_right(bounds.value, key) for key in run["key"].to_pylist()]
            )
            offsets = arrays.run_offsets(range_ids)
            slices = arrays.list_column(run.to_struct_array(), offsets)
            yield pa.record_batch({"range": range_ids[offsets[:-1]], "run": slices})

    run_schema = StructType().add("range", "long").add("run", ArrayType(keyed.schema))
    merged_schema = StructType.fromDDL("range long, place long, number long").add(
        keyed.schema["row"]
    )
    slices = keyed.mapInArrow(sort_runs, run_schema)
    merged = materialize_as_parquet(
        slices.groupBy("range").applyInArrow(_merge_sorted_slices, merged_schema),
        "index",
    )
    release(keyed)

    continues_previous_key = F.col("row.url_key") == F.col("open_key")
    return lookup_join(merged, _range_starts(merged), ["range"]).select(
        "row.*",
        (F.col("rows_before") + F.col("place")).alias("position"),
        (
            F.when(continues_previous_key, F.col("open_rows")).otherwise(0)
            + F.col("number")
        ).alias("capture_number"),
    )


def merge_order(keys: Sequence, offsets: Sequence[int]) -> list[int]:
    """Return the indices that sort ``keys`` ascending, given the offsets of its sorted runs.

    This is a stable k-way merge using a loser tree. Each internal node stores the run that lost
    there, so the winner's next key is only compared with the losers on its leaf-to-root path.
    """
    heads, ends = list(offsets[:-1]), offsets[1:]
    num_runs = len(heads)

    def precedes(a: int, b: int) -> bool:
        if heads[a] == ends[a] or heads[b] == ends[b]:
            return heads[a] < ends[a]
        return (keys[heads[a]], a) < (keys[heads[b]], b)

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if precedes(a, b) else (b, a)

    order = []
    winner = winners[1] if num_runs else None
    for _ in keys:
        order.append(heads[winner])
        heads[winner] += 1
        node = num_runs + winner
        while node := node // 2:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
    return order


def _sort_key() -> Column:
    """Build the binary sort key. It ends in a nondeterministic id, so it must be materialized."""

    def to_sortable_hex(value: Column) -> Column:
        return F.coalesce(F.lpad(F.hex(value.bitwiseXOR(-(2**63))), 16, "0"), F.lit(""))

    time_key = F.coalesce(
        F.col("captured_at").cast("timestamp_ntz").cast("string"), F.lit("")
    )
    page_key = to_sortable_hex(F.col("page_id").cast("long"))
    tiebreaker = F.hex(F.monotonically_increasing_id())
    return F.concat_ws("\0", "url_key", time_key, page_key, tiebreaker).cast("binary")


def _sample_range_bounds(keyed: DataFrame, range_rows: int) -> list[bytes]:
    """Estimate the lower bounds of the key ranges by sampling a few keys per range."""
    num_rows = keyed.count()
    num_samples = _SAMPLES_PER_RANGE * get_partition_count(
        keyed.sparkSession, num_rows, range_rows
    )
    sample = keyed.select("key").filter(
        hash_partition_id(max(num_rows // num_samples, 1), "key") == 0
    )
    return sorted(bytes(row.key) for row in sample.collect())[::_SAMPLES_PER_RANGE]


def _merge_sorted_slices(slices: pa.Table) -> pa.Table:
    entries, offsets = arrays.flatten_lists(slices["run"])
    order = merge_order(entries.field("key").to_pylist(), offsets.tolist())
    rows = entries.field("row").take(order)
    url_offsets = arrays.run_offsets(
        rows.field("url_key").dictionary_encode().indices.to_numpy()
    )
    return pa.table(
        {
            "range": pa.repeat(slices["range"][0], len(rows)),
            "place": np.arange(len(rows)),
            "number": arrays.concatenate_ranges(0, np.diff(url_offsets)),
            "row": rows,
        }
    )


def _range_starts(merged: DataFrame) -> DataFrame:
    """Summarize the rows before each range: their count, last URL key and that key's row count."""
    range_stats = merged.groupBy("range").agg(
        F.count("*").alias("rows"),
        F.max("row.url_key").alias("last_key"),
        (F.max_by("number", "place") + 1).alias("last_rows"),
    )
    running_key_count = F.sum("last_rows").over(
        Window.partitionBy("last_key").orderBy("range")
    )
    range_window = Window.orderBy("range")
    return range_stats.withColumn("so_far", running_key_count).select(
        "range",
        (F.sum("rows").over(range_window) - F.col("rows")).alias("rows_before"),
        F.lag("last_key").over(range_window).alias("open_key"),
        F.lag("so_far").over(range_window).alias("open_rows"),
    )
