"""Signature trees for set similarity joins within a single task.

Each leaf is the token bitmap of one set. Each internal node stores the bitwise OR of its children's
bitmaps and their minimum and maximum set sizes. Bits are assigned per task, one for each token that
occurs in at least two sets, so the upper bound used to prune internal nodes equals the exact
similarity at the leaves.
"""

from typing import NamedTuple

import numpy as np

from ordertide.llm import arrays

_FAN_OUT = 4
_WORDS_PER_STEP = 2**17


class Level(NamedTuple):
    """One tree level. Node ``i`` has up to ``_FAN_OUT`` children, starting at ``i * _FAN_OUT``."""

    bitmaps: np.ndarray
    min_size: np.ndarray
    max_size: np.ndarray

    def parents(self) -> "Level":
        child_starts = np.arange(0, len(self.bitmaps), _FAN_OUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, child_starts),
            np.minimum.reduceat(self.min_size, child_starts),
            np.maximum.reduceat(self.max_size, child_starts),
        )


def build_token_bitmaps(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one bitmap per set, stored as a row of 64-bit words.

    Tokens that occur in only one set cannot contribute to an overlap and are not assigned a bit.
    """
    _, token_ids, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    shared_mask = is_shared[token_ids]
    bit_indices = (np.cumsum(is_shared) - 1)[token_ids[shared_mask]]
    words_per_bitmap = int(is_shared.sum()) // 64 + 1
    bitmaps = np.zeros((len(offsets) - 1) * words_per_bitmap, np.uint64)
    word_indices = (
        arrays.offsets_to_row_indices(offsets)[shared_mask] * words_per_bitmap
        + bit_indices // 64
    )
    np.add.at(
        bitmaps, word_indices, np.uint64(1) << (bit_indices % 64).astype(np.uint64)
    )
    return bitmaps.reshape(-1, words_per_bitmap)


def common_bits(
    left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Count the bits set in both ``left[a]`` and ``right[b]``, in chunks to bound memory use."""
    counts = np.empty(len(a), np.int64)
    chunk_size = _WORDS_PER_STEP // left.shape[1] + 1
    for start in range(0, len(a), chunk_size):
        chunk = slice(start, start + chunk_size)
        intersection = left.take(a[chunk], axis=0) & right.take(b[chunk], axis=0)
        counts[chunk] = np.bitwise_count(intersection).sum(axis=1)
    return counts


def find_similar_pairs(
    left: Level, right: Level | None, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf pairs with a Jaccard similarity of at least ``threshold_pct`` percent.

    Both trees are traversed level by level from their roots. If ``right`` is None, ``left`` is
    self-joined and each pair is returned once.
    """
    levels = [(left, right or left)]
    while max(len(level.bitmaps) for level in levels[-1]) > 1:
        levels.append(tuple(level.parents() for level in levels[-1]))

    child_a, child_b = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    a = b = np.zeros(1, np.int64)
    for left_level, right_level in reversed(levels):
        a = (_FAN_OUT * a[:, None] + child_a).ravel()
        b = (_FAN_OUT * b[:, None] + child_b).ravel()
        is_valid = (a < len(left_level.bitmaps)) & (b < len(right_level.bitmaps))
        if right is None:
            is_valid &= a < b if left_level is left else a <= b
        a, b = a[is_valid], b[is_valid]
        is_candidate = _may_be_similar(left_level, right_level, a, b, threshold_pct)
        a, b = a[is_candidate], b[is_candidate]
    return a, b


def _may_be_similar(
    left: Level, right: Level, a: np.ndarray, b: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Check whether each node pair's upper bound on Jaccard similarity meets the threshold."""
    overlap = common_bits(left.bitmaps, right.bitmaps, a, b)
    overlap = np.minimum(overlap, np.minimum(left.max_size[a], right.max_size[b]))
    union = (
        np.maximum(left.min_size[a], overlap)
        + np.maximum(right.min_size[b], overlap)
        - overlap
    )
    return 100 * overlap >= threshold_pct * union
