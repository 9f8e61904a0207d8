"""Substring deduplication using relative Lempel-Ziv parsing against all earlier documents.

Each document is split into overlapping reference blocks, so that every window of ``min_words``
words is fully contained in one block. All windows are added to a single hash-partitioned index.
For each document, the index identifies the earlier blocks that can supply a long factor; no other
block could cover additional words. Those blocks are joined to the document, which is then greedily
factorized against them using exact word comparison.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm import arrays
from ordertide.llm.corpus import (
    get_partition_count,
    deduplicate_documents,
    use_small_batches,
    with_struct_fields,
)
from ordertide.llm.factors import find_long_factors
from ordertide.llm.packets import PACKET_SCHEMA, from_packets, make_records, to_packets
from ordertide.llm.words import WordSpans, split_words
from ordertide.operators.joins import lookup_join, salted_join
from ordertide.scratch import materialize_as_parquet

_BLOCK_WINDOWS = 64
_BUCKET_TEXT_BYTES = 4 * 2**20

_ENTRY_DTYPE = np.dtype([("key", "<u8"), ("doc_id", "<i8"), ("block", "<i4")])
_ROUTE_SCHEMA = "doc_id long, source_id long, block int"
_BLOCK_SCHEMA = "source_id long, block int, passage binary"
_PARSED_SCHEMA = (
    "text string, n_words long, n_removed long,"
    " spans array<struct<start: long, length: long, source_id: long, source_start: long>>"
)


def remove_repeated_passages(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur in a lower ``doc_id``.

    Returns the documents with deduplicated ``text``, plus ``n_words`` (before removal),
    ``n_removed`` and ``spans``, overwriting any existing columns with those names. Each span holds
    its starting word index and length, and the id of an earlier source document and the position
    within it. Spans may overlap.

    Words are compared exactly, against the original input. Whitespace between words is ignored for
    matching and preserved in the remaining text. Repeats within a single document are kept. Null
    and blank texts have no words and are unchanged. Null and duplicate ids are handled as in
    :func:`~ordertide.llm.corpus.deduplicate_documents`. Empty input produces an empty result.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    use_small_batches(docs.sparkSession)
    docs = deduplicate_documents(docs)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    routes = materialize_as_parquet(_route_blocks(texts, min_words), "routes")
    references = (
        salted_join(
            routes, _extract_blocks(texts, routes, min_words), ["source_id", "block"]
        )
        .groupBy("doc_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("source_id", "block", "passage"))
            ).alias("spans")
        )
    )

    @F.arrow_udf(_PARSED_SCHEMA)
    def parse(text: pa.Array, blocks: pa.Array) -> pa.Array:
        return _parse_batch(min_words, text, blocks)

    docs_with_blocks = docs.drop("spans").join(
        references.hint("merge"), "doc_id", "left"
    )
    return with_struct_fields(docs_with_blocks, parse("text", "spans"))


def _route_blocks(texts: DataFrame, width: int) -> DataFrame:
    """Find one source block for each window that also occurs in an earlier document."""
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0]
    buckets = get_partition_count(texts.sparkSession, text_bytes, _BUCKET_TEXT_BYTES)
    # Sorting also makes task retries deterministic: the same batches produce the same entries.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    entries = sorted_texts.mapInArrow(
        partial(_index_windows, width, buckets), PACKET_SCHEMA
    )
    return (
        entries.groupBy("target").applyInArrow(_match_bucket, _ROUTE_SCHEMA).distinct()
    )


def _index_windows(
    width: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = _build_index_entries(
            split_words(batch["text"]), batch["doc_id"].to_numpy(), width
        )
        yield from to_packets(
            entries, (entries["key"] >> 32) * buckets >> 32
        ).to_batches()


def _build_index_entries(
    words: WordSpans, doc_ids: np.ndarray, width: int
) -> np.ndarray:
    """Build an index entry for the first occurrence of each window in a batch.

    Later documents in the batch are matched to that block locally. Each match is emitted as two
    entries under its own key, so very common passages do not cause bucket skew.
    """
    starts = words.window_starts(width)
    keys = arrays.hash_windows(words.hashes(), width)[starts]
    order = np.argsort(keys)
    keys, starts = keys[order], starts[order]
    run_offsets = arrays.run_offsets(keys)
    first_starts = np.minimum.reduceat(starts, run_offsets[:-1])
    word_rows = arrays.offsets_to_row_indices(words.offsets)
    first_rows = word_rows[first_starts]
    first_blocks = (first_starts - words.offsets[first_rows]) // _BLOCK_WINDOWS

    rows = word_rows[starts]
    run_indices = arrays.offsets_to_row_indices(run_offsets)
    is_later_doc = rows != first_rows[run_indices]
    later_doc_ids = doc_ids[rows[is_later_doc]]
    matched_runs = run_indices[is_later_doc]
    source_ids = doc_ids[first_rows[matched_runs]]
    blocks = first_blocks[matched_runs]
    match_keys, unique_indices = np.unique(
        arrays.hash_rows(later_doc_ids, source_ids, blocks), return_index=True
    )
    return np.concatenate(
        [
            make_records(
                _ENTRY_DTYPE, keys[run_offsets[:-1]], doc_ids[first_rows], first_blocks
            ),
            make_records(
                _ENTRY_DTYPE,
                match_keys,
                source_ids[unique_indices],
                blocks[unique_indices],
            ),
            make_records(_ENTRY_DTYPE, match_keys, later_doc_ids[unique_indices], 0),
        ]
    )


def _match_bucket(packets: pa.Table) -> pa.Table:
    entries = from_packets(packets, _ENTRY_DTYPE)
    order = np.argsort(entries["key"])
    run_sizes = np.diff(arrays.run_offsets(entries["key"][order]))
    duplicates = entries.take(order[np.repeat(run_sizes > 1, run_sizes)])
    duplicates = duplicates.take(np.lexsort((duplicates["doc_id"], duplicates["key"])))
    run_offsets = arrays.run_offsets(duplicates["key"])
    sources = duplicates.take(np.repeat(run_offsets[:-1], np.diff(run_offsets)))
    routes = {
        "doc_id": duplicates["doc_id"],
        "source_id": sources["doc_id"],
        "block": sources["block"],
    }
    return pa.table(routes).filter(sources["doc_id"] < duplicates["doc_id"])


def _extract_blocks(texts: DataFrame, routes: DataFrame, width: int) -> DataFrame:
    """Extract the text of each distinct block referenced by ``routes``."""
    required_blocks = routes.groupBy(F.col("source_id").alias("doc_id")).agg(
        F.collect_set("block").alias("blocks")
    )

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch["text"])
            blocks, offsets = arrays.flatten_lists(batch["blocks"])
            rows = arrays.offsets_to_row_indices(offsets)
            first_words = words.offsets[
                rows
            ] + _BLOCK_WINDOWS * blocks.to_numpy().astype(np.int64)
            last_words = (
                np.minimum(
                    first_words + _BLOCK_WINDOWS + width - 1, words.offsets[rows + 1]
                )
                - 1
            )
            spans = zip(
                words.starts[first_words].tolist(), words.ends[last_words].tolist()
            )
            passages = pa.array(
                [words.data[start:end].tobytes() for start, end in spans], pa.binary()
            )
            source_ids = batch["doc_id"].take(rows)
            yield pa.record_batch(
                {"source_id": source_ids, "block": blocks, "passage": passages}
            )

    return lookup_join(texts, required_blocks, ["doc_id"]).mapInArrow(
        extract_passages, _BLOCK_SCHEMA
    )


def _parse_batch(width: int, texts: pa.Array, references: pa.Array) -> pa.StructArray:
    blocks, block_offsets = arrays.flatten_lists(references)
    rows, starts, lengths, block_indices, source_starts = find_long_factors(
        texts, blocks.field("passage"), block_offsets, width
    )
    source_ids = blocks.field("source_id").to_numpy()[block_indices]
    source_starts += _BLOCK_WINDOWS * blocks.field("block").to_numpy()[
        block_indices
    ].astype(np.int64)

    # Merge contiguous factors from adjacent blocks of the same source into a single span.
    ends = starts + lengths
    segment_ids = np.cumsum(starts > np.roll(ends, 1))
    run_offsets = arrays.run_offsets(
        rows, source_ids, source_starts - starts, segment_ids
    )
    first = run_offsets[:-1]
    last = run_offsets[1:] - 1
    spans = pa.StructArray.from_arrays(
        [
            starts[first],
            ends[last] - starts[first],
            source_ids[first],
            source_starts[first],
        ],
        ["start", "length", "source_id", "source_start"],
    )

    words = split_words(texts)
    is_removed = np.zeros(len(words.starts), bool)
    is_removed[arrays.concatenate_ranges(words.offsets[rows] + starts, lengths)] = True
    return pa.StructArray.from_arrays(
        [
            _remove_words(texts, words, is_removed),
            words.counts,
            np.diff(arrays.lengths_to_offsets(is_removed)[words.offsets]),
            arrays.list_column(
                spans, np.searchsorted(rows[first], np.arange(len(texts) + 1))
            ),
        ],
        ["text", "n_words", "n_removed", "spans"],
    )


def _remove_words(
    texts: pa.Array, words: WordSpans, is_removed: np.ndarray
) -> pa.Array:
    """Remove the flagged words and their trailing whitespace from each text."""
    _, text_offsets = arrays.flatten_bytes(texts)
    removed_indices = np.flatnonzero(is_removed)
    rows = arrays.offsets_to_row_indices(words.offsets)[removed_indices]
    next_starts = np.append(words.starts, len(words.data))[removed_indices + 1]
    ends = np.minimum(next_starts, text_offsets[rows + 1])
    return arrays.remove_spans(texts, words.starts[removed_indices], ends)
