"""Greedy relative Lempel-Ziv factorization of each text in a batch against its reference blocks."""

from bisect import bisect_left

import numpy as np
import pyarrow as pa

from ordertide.llm import arrays
from ordertide.llm.words import split_words


def find_long_factors(
    texts: pa.Array, blocks: pa.Array, block_offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return factors of at least ``width`` words, in order, covering all windows found in a block.

    Text ``i`` is parsed against ``blocks[block_offsets[i]:block_offsets[i + 1]]``. The result has
    one column per factor and five rows: text index, word offset in the text, length, block index
    and word offset in the block.

    A greedy factor can end inside a window that matches elsewhere, leaving a remainder too short
    to be detected. Parsing therefore resumes from the last matching window that spans the factor
    boundary, if there is one.
    """
    text_rows = np.flatnonzero(np.diff(block_offsets))
    owners = np.concatenate([text_rows, arrays.offsets_to_row_indices(block_offsets)])
    sequences = pa.chunked_array([texts.take(text_rows).cast(blocks.type), blocks])
    index = _BlockIndex(sequences, owners, len(text_rows), width)

    factors, seed_idx = [], 0
    while seed_idx < len(index.seeds):
        start = index.seeds[seed_idx]
        length, ref_start = index.longest_match(seed_idx)
        seed_idx += 1
        if length >= width:
            factors.append((start, length, ref_start))
            boundary = start + length
            seed_idx = np.searchsorted(index.seeds, boundary, "right")
            seed_idx -= index.seeds[seed_idx - 1] + width > boundary

    starts, lengths, ref_starts = np.array(factors, np.int64).reshape(-1, 3).T
    text_idx = index.sequence_of[starts]
    block_idx = index.sequence_of[ref_starts]
    starts = starts - index.offsets[text_idx]
    ref_starts = ref_starts - index.offsets[block_idx]
    return np.stack(
        [text_rows[text_idx], starts, lengths, block_idx - len(text_rows), ref_starts]
    )


class _BlockIndex:
    """Suffix index over the reference blocks, grouped by owning text and first window.

    ``sequences`` holds the texts followed by the blocks, and positions are word offsets into their
    concatenation. ``seeds`` are the text positions whose window occurs in a block of that text.
    """

    def __init__(
        self, sequences: pa.ChunkedArray, owners: np.ndarray, num_texts: int, width: int
    ):
        words = split_words(sequences)
        self.offsets = words.offsets
        self.sequence_of = arrays.offsets_to_row_indices(words.offsets)
        self._numbers, _ = words.numbered()
        self._longest_block = words.counts[num_texts:].max(initial=0)

        starts = words.window_starts(width)
        owner_word_keys = owners[self.sequence_of] << 32 | self._numbers
        keys = arrays.hash_windows(arrays.hash_rows(owner_word_keys), width)
        text_pos, block_pos = np.split(
            starts, [np.searchsorted(starts, words.offsets[num_texts])]
        )
        self._suffixes = block_pos[np.argsort(keys[block_pos])]
        self._groups = arrays.run_offsets(keys[self._suffixes])
        group_idx = arrays.find_sorted(
            keys[self._suffixes[self._groups[:-1]]], keys[text_pos]
        )
        self.seeds = text_pos[group_idx >= 0]
        self._group_of = group_idx[group_idx >= 0]
        self._sorted_groups: dict[int, list[int]] = {}

    def longest_match(self, seed_idx: int) -> tuple[int, int]:
        """Return the length and position of a seed's longest match in the reference blocks."""
        start = self.seeds[seed_idx]
        group = self._group_of[seed_idx]
        if group not in self._sorted_groups:
            suffixes = self._suffixes[self._groups[group] : self._groups[group + 1]]
            self._sorted_groups[group] = sorted(
                sorted(suffixes.tolist()), key=self._sort_key
            )
        candidates = self._sorted_groups[group]
        insertion_point = bisect_left(
            candidates, self._sort_key(start), key=self._sort_key
        )
        neighbours = candidates[max(insertion_point - 1, 0) : insertion_point + 1]
        return max(
            (self._common_words(start, ref_start), ref_start)
            for ref_start in neighbours
        )

    def _suffix(self, start: int) -> np.ndarray:
        end = min(
            start + self._longest_block, self.offsets[self.sequence_of[start] + 1]
        )
        return self._numbers[start:end]

    def _sort_key(self, start: int) -> bytes:
        return self._suffix(start).tobytes()

    def _common_words(self, start: int, ref_start: int) -> int:
        a = self._suffix(start)
        b = self._suffix(ref_start)
        is_mismatch = a[: len(b)] != b[: len(a)]
        first_mismatch = is_mismatch.argmax()
        return first_mismatch if is_mismatch[first_mismatch] else len(is_mismatch)
