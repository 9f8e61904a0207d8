"""Tokenize batches of texts into words on ASCII spaces, tabs and line breaks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ordertide.llm import arrays


class WordSpans(NamedTuple):
    """Byte spans of all words in a batch. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return arrays.hash_spans(self.data, self.starts, self.ends)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's index and the vocabulary."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        words_and_gaps = arrays.binary_column(self.data, boundaries)
        encoded = words_and_gaps.take(
            2 * np.arange(len(self.starts))
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within one text."""
        return arrays.concatenate_ranges(
            self.offsets[:-1], np.maximum(self.counts - width + 1, 0)
        )


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    lower = data | 0x20
    return (lower >= ord("a")) & (lower <= ord("z"))


def split_words(texts: pa.Array | pa.ChunkedArray) -> WordSpans:
    """Split each text into word spans. A null text has no words."""
    data, text_offsets = arrays.flatten_bytes(texts)
    in_word = ~is_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, text_offsets))


def shingle_sets(words: WordSpans, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, and per-text offsets into them.

    A text with fewer than ``width`` words has one shingle, and a text without words has none.
    """
    counts = words.counts
    padded_starts = words.offsets[:-1] + (width - 1) * np.arange(len(counts))
    padded = np.zeros(len(words.starts) + (width - 1) * len(counts), np.uint64)
    padded[arrays.concatenate_ranges(padded_starts, counts)] = words.hashes()
    n_shingles = np.maximum(counts - width + 1, counts > 0)
    shingles = arrays.hash_windows(padded, width)[
        arrays.concatenate_ranges(padded_starts, n_shingles)
    ]

    offsets = arrays.lengths_to_offsets(n_shingles)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    distinct_indices = arrays.run_offsets(
        shingles, arrays.offsets_to_row_indices(offsets)
    )[:-1]
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)
