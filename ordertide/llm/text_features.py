"""Document-level binary text features, encoded with feature hashing.

*Content* features indicate the presence of a word or word prefix, ignoring case and surrounding
punctuation. They are not normalized by length, so a few informative words still count in a long
text. *Style* features indicate that the fraction of words with a given shape, the fraction of
repeated words, or the text length passes a threshold.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordertide.llm import arrays
from ordertide.llm.words import split_words

_STEM_LENGTHS = (4, 5, 7)
_RATIO_BINS = np.array([0.04, 0.08, 0.16, 0.32, 0.5, 0.7])
_LENGTH_BINS = 4 ** np.arange(1, 8)
# Added to the word count when computing ratios, to suppress style features in very short texts.
_SMOOTHING_WORDS = 8

# A word's shape is the character class of its first and last bytes. Unlisted bytes are class 0.
_SYMBOLS = "#$%&*+/<=>@\\^_`{|}~"
_CHAR_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "\"'()[]-",
    _SYMBOLS,
]
_CHAR_CLASS_COUNT = len(_CHAR_CLASSES) + 1
_BYTE_TO_CHAR_CLASS = np.array(
    [
        sum(
            class_id * (chr(byte) in chars)
            for class_id, chars in enumerate(_CHAR_CLASSES, 1)
        )
        for byte in range(256)
    ]
)


def extract_text_features(
    texts: pa.Array, known_hashes: np.ndarray | None = None
) -> pa.ListArray:
    """Return each text's distinct features as 31-bit hashes, or null if it has no words.

    If a sorted ``known_hashes`` array is given, return indices into it instead and drop unknown
    features.
    """
    words = split_words(texts)
    word_ids, vocabulary = words.numbered()
    word_rows = arrays.offsets_to_row_indices(words.offsets)
    rows, distinct_word_ids = _distinct_pairs(word_rows, word_ids)
    distinct_counts = np.bincount(rows, minlength=len(texts))

    def to_feature_ids(hashes: np.ndarray) -> np.ndarray:
        truncated = (arrays.hash_rows(hashes) >> 33).astype(np.int32)
        return (
            truncated
            if known_hashes is None
            else arrays.find_sorted(known_hashes, truncated).astype(np.int32)
        )

    content_ids = to_feature_ids(_content_hashes(vocabulary))[distinct_word_ids]
    word_indices, stem_indices = np.nonzero(content_ids >= 0)
    style_rows, style_ids = np.nonzero(
        _style_features(words.counts, distinct_counts, word_rows, word_ids, vocabulary)
    )
    style_ids = to_feature_ids(style_ids)
    rows, features = _distinct_pairs(
        np.concatenate([rows[word_indices], style_rows[style_ids >= 0]]),
        np.concatenate(
            [content_ids[word_indices, stem_indices], style_ids[style_ids >= 0]]
        ),
    )
    feature_lists = arrays.list_column(
        features, np.searchsorted(rows, np.arange(len(texts) + 1))
    )
    return pc.if_else(words.counts > 0, feature_lists, None)


def _distinct_pairs(
    rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(rows << 32 | values)
    pairs = pairs[arrays.run_offsets(pairs)[:-1]]
    return pairs >> 32, pairs.astype(np.int32)


def _content_hashes(words: pa.Array) -> np.ndarray:
    """Return one row per word with hashes of its prefixes and the full word plus an end marker."""
    normalized = pc.ascii_trim(
        pc.utf8_lower(words.view(pa.string())), string.punctuation
    )
    terminated = pc.binary_join_element_wise(normalized, "", " ")
    hashes = []
    for form in [
        *(pc.utf8_slice_codeunits(terminated, 0, length) for length in _STEM_LENGTHS),
        terminated,
    ]:
        data, offsets = arrays.flatten_bytes(form)
        hashes.append(arrays.hash_spans(data, offsets[:-1], offsets[1:]))
    return np.column_stack(hashes)


def _style_features(
    word_counts: np.ndarray,
    distinct_counts: np.ndarray,
    rows: np.ndarray,
    word_ids: np.ndarray,
    vocabulary: pa.Array,
) -> np.ndarray:
    """Return one row of flags per text for the word shape, repetition and length thresholds."""
    data, offsets = arrays.flatten_bytes(vocabulary)
    shapes = (
        _CHAR_CLASS_COUNT * _BYTE_TO_CHAR_CLASS[data[offsets[:-1]]]
        + _BYTE_TO_CHAR_CLASS[data[offsets[1:] - 1]]
    )
    flat_indices = rows * _CHAR_CLASS_COUNT**2 + shapes[word_ids]
    shape_counts = np.bincount(
        flat_indices, minlength=len(word_counts) * _CHAR_CLASS_COUNT**2
    )
    is_adjacent_repeat = (word_ids[1:] == word_ids[:-1]) & (rows[1:] == rows[:-1])
    repeat_counts = np.bincount(
        rows[1:][is_adjacent_repeat], minlength=len(word_counts)
    )

    totals = np.column_stack(
        [
            shape_counts.reshape(-1, _CHAR_CLASS_COUNT**2),
            repeat_counts,
            word_counts - distinct_counts,
        ]
    )
    ratios = totals / (word_counts + _SMOOTHING_WORDS)[:, None]
    return np.hstack(
        [
            *(ratios > threshold for threshold in _RATIO_BINS),
            word_counts[:, None] >= _LENGTH_BINS,
        ]
    )
