"""Per-task cache that avoids re-tokenizing repeated chunks of text, usually words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordertide.llm import arrays

IDS = pa.list_(pa.int32())
_CACHE_BYTES = 16 * 2**20


class ChunkCache:
    """Size-bounded cache of the token ids that ``encode_fn`` returns for byte chunks."""

    def __init__(self, encode_fn: Callable[[pa.Array], pa.ListArray]):
        self._encode = encode_fn
        self._chunks = pa.array([], pa.binary())
        self._ids = pa.array([], IDS)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> pa.ListArray:
        """Return each text's token ids, given a mask of byte positions where it can be split."""
        # Arrow would otherwise retain the previous batch's memory, which NumPy can't reuse.
        pa.default_memory_pool().release_unused()
        is_boundary = np.append(split_mask, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = arrays.binary_column(data, boundaries).dictionary_encode()
        ids = self._ids_of(chunks.dictionary).take(chunks.indices)
        return arrays.concatenate_lists(ids, np.searchsorted(boundaries, offsets))

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.ListArray:
        indices = (
            pc.index_in(distinct_chunks, self._chunks).fill_null(-1).to_numpy().copy()
        )
        is_miss = indices < 0
        new_chunks = distinct_chunks.filter(is_miss)
        indices[is_miss] = len(self._chunks) + np.arange(len(new_chunks))
        ids = pa.concat_arrays([self._ids, self._encode(new_chunks)])
        # Frequent chunks appear early, so nothing is evicted once the cache is full.
        if self._chunks.nbytes + new_chunks.nbytes + ids.nbytes <= _CACHE_BYTES:
            self._chunks, self._ids = pa.concat_arrays([self._chunks, new_chunks]), ids
        return ids.take(indices)
