"""NumPy views of Arrow batches, and helpers for ragged arrays stored as values and row offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary column into bytes and row offsets, treating nulls as empty."""
    if isinstance(values, pa.ChunkedArray):
        values = values.cast(pa.large_binary()).combine_chunks()
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from flat data and row offsets; the inverse of :func:`flatten_bytes`.

    Offsets are measured in elements of ``data``, regardless of their byte size.
    """
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def remove_spans(texts: pa.Array, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Remove byte spans from ``texts``, preserving nulls.

    Spans index into the output of :func:`flatten_bytes` and must be sorted and disjoint.
    """
    data, offsets = flatten_bytes(texts)
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    bytes_removed_before = lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, offsets)
    ]
    cleaned_texts = binary_column(data[keep_mask], offsets - bytes_removed_before).view(
        pa.string()
    )
    return pc.if_else(texts.is_valid(), cleaned_texts, None)


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list column into values and row offsets, treating nulls as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def concatenate_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each group of consecutive ``lists`` delimited by ``offsets`` into one list."""
    values, value_offsets = flatten_lists(lists)
    return list_column(values, value_offsets[offsets])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concatenate_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the first index of each target in ``sorted_values``, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(targets.shape, -1)
    indices = np.searchsorted(sorted_values, targets)
    return np.where(sorted_values.take(indices, mode="clip") == targets, indices, -1)


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of integers. It is collision-free for a single column."""
    hashes = _HASH_MULTIPLIER
    for column in columns:
        hashes = hashes + column.astype(np.uint64, copy=False)
        for shift in (32, 29, 32):
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> shift
    return hashes


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading one 8-byte word at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    hashes = hash_rows(words[starts] & _BYTE_MASKS.take(sizes, mode="clip"))
    hashes += sizes.astype(np.uint64)

    long_spans = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_spans] - 1) // 8
    word_idx = concatenate_ranges(np.ones_like(long_spans), tail_counts)
    span_idx = np.repeat(long_spans, tail_counts)
    tail_words = words[starts[span_idx] + 8 * word_idx] & _BYTE_MASKS.take(
        sizes[span_idx] - 8 * word_idx, mode="clip"
    )
    hashes[long_spans] += np.add.reduceat(
        hash_rows(tail_words ^ hash_rows(word_idx)),
        lengths_to_offsets(tail_counts)[:-1],
    )
    return hashes


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each complete sliding window of ``window_size`` elements."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        window_hashes += hashes[offset : offset + num_windows]
        window_hashes *= _HASH_MULTIPLIER
    return window_hashes
