"""Byte-level BPE encoding by forced-boundary splitting, and decoding.

If two bytes are never adjacent in any vocabulary token, no merge can join them. Text is split at
every such pair, in addition to the tokenizer's own pre-tokenization. Each distinct fragment is
encoded once, independently, and the token ids are concatenated. The output matches the
``tokenizers`` library with no special tokens added, no truncation and no padding.
"""

import json
import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from ordertide.llm import arrays
from ordertide.llm.chunk_cache import IDS, ChunkCache
from ordertide.llm.corpus import use_small_batches
from ordertide.llm.tokenizer_files import BYTE_BPE, ALIAS_TO_BYTE, read_tokenizer
from ordertide.llm.words import is_ascii_letter, is_space

_NO_MERGE = np.iinfo(np.int32).max


class BytePairCodec:
    """Column functions for one byte-level BPE tokenizer. Rows are processed independently."""

    def __init__(self, spark: SparkSession, tokenizer_file: str = BYTE_BPE):
        use_small_batches(spark)
        vocabulary = load_vocabulary(read_tokenizer(tokenizer_file))
        self._vocabulary = spark.sparkContext.broadcast(tuple(vocabulary))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null or empty text yields an empty array."""
        broadcast_vocab = self._vocabulary

        @F.arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return encode_batches(Vocabulary(*broadcast_vocab.value), batches)

        return bpe_encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens.

        Null and unknown ids are skipped, a null list yields an empty string, and invalid UTF-8
        bytes are replaced with U+FFFD.
        """
        broadcast_vocab = self._vocabulary

        @F.arrow_udf("string")
        def bpe_decode(batch: pa.Array) -> pa.Array:
            return decode_batch(Vocabulary(*broadcast_vocab.value), batch)

        return bpe_decode(ids)


class Vocabulary(NamedTuple):
    tokens: pa.Array
    """Token bytes, indexed by token id."""
    added: dict[bytes, int]
    """Ids of added tokens, which are matched verbatim before any splitting."""
    byte_ids: np.ndarray
    """Token id of each single byte."""
    is_forced_cut: np.ndarray
    """True for byte pairs that occur in no token, indexed by ``256 * left + right``."""
    pairs: np.ndarray
    """Sorted token id pairs of all merges, packed as ``left << 32 | right``."""
    pair_ranks: np.ndarray
    """Merge rank of each entry in ``pairs``, followed by a ``_NO_MERGE`` sentinel."""
    merged_ids: np.ndarray
    """Token id produced by each merge, indexed by rank."""


def load_vocabulary(tokenizer_json: str) -> Vocabulary:
    """Build lookup tables from tokenizer JSON. Raises unless it is plain byte-level BPE."""
    config = json.loads(tokenizer_json)
    _validate_byte_bpe_config(config)
    vocab = config["model"]["vocab"]
    bytes_to_id = {
        t.translate(ALIAS_TO_BYTE).encode("latin-1"): id_ for t, id_ in vocab.items()
    }
    added_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    id_to_bytes = {id_: token for token, id_ in (bytes_to_id | added_tokens).items()}

    is_forced_cut = np.ones(256 * 256, bool)
    is_forced_cut[
        [256 * a + b for token in bytes_to_id for a, b in zip(token, token[1:])]
    ] = False

    merges = [
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    ]
    merges = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64)
    left, right, merged = merges.reshape(-1, 3).T
    ranks = np.arange(len(merged))
    rank_by_id = np.full(max(id_to_bytes) + 1, -1)
    rank_by_id[merged] = ranks
    if (np.maximum(rank_by_id[left], rank_by_id[right]) >= ranks).any():
        raise ValueError("a merge uses a token that a later merge makes")
    pair_order = np.argsort(left << 32 | right)
    return Vocabulary(
        tokens=pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(len(rank_by_id))], pa.binary()
        ),
        added=added_tokens,
        byte_ids=np.array(
            [bytes_to_id[bytes([byte])] for byte in range(256)], np.int32
        ),
        is_forced_cut=is_forced_cut,
        pairs=(left << 32 | right)[pair_order],
        pair_ranks=np.append(pair_order, _NO_MERGE).astype(np.int32),
        merged_ids=merged.astype(np.int32),
    )


def _validate_byte_bpe_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or config["normalizer"]
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def encode_batches(
    vocabulary: Vocabulary, batches: Iterator[pa.Array]
) -> Iterator[pa.ListArray]:
    cache = ChunkCache(partial(_encode_chunks, vocabulary))
    for texts in batches:
        data, offsets = arrays.flatten_bytes(texts)
        yield cache.encode(
            data, offsets, _find_word_boundaries(vocabulary, data, offsets)
        )


def decode_batch(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    ids, offsets = arrays.flatten_lists(id_lists)
    ids = ids.fill_null(-1).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.tokens)))
    data, token_offsets = arrays.flatten_bytes(vocabulary.tokens.take(valid_ids))
    texts = arrays.binary_column(data, token_offsets[offsets])
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )


def _find_word_boundaries(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of the pre-tokenizer word boundaries detectable from two adjacent bytes.

    Boundaries are marked at the last whitespace byte before non-whitespace, at the end of a run of
    letters, and at both ends of an added token.
    """
    is_whitespace = is_space(data)
    is_letter = is_ascii_letter(data)
    is_ascii = data < 0x80
    # In UTF-8, non-ASCII whitespace starts with C2, E1, E2 or E3.
    starts_non_space = ~is_whitespace & (data != 0xC2) & ((data < 0xE1) | (data > 0xE3))
    starts_non_space = np.append(starts_non_space, False)
    added_spans = list(_find_added_token_spans(vocabulary, data, offsets))
    starts_non_space[[*offsets, *(start for start, _ in added_spans)]] = False

    is_boundary = is_whitespace & starts_non_space[1:]
    is_boundary[1:] |= is_letter[:-1] & ~is_letter[1:] & is_ascii[1:]
    for start, end in added_spans:
        is_boundary[start:end] = False
        is_boundary[start] = is_boundary[end : end + 1] = True
    return is_boundary


def _find_added_token_spans(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[int, int]]:
    if vocabulary.added:
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        text = data.tobytes()
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            yield from (match.span() for match in pattern.finditer(text, start, end))


def _encode_chunks(vocabulary: Vocabulary, chunks: pa.Array) -> pa.ListArray:
    """Split chunks at word and forced boundaries, then encode each distinct fragment."""
    data, offsets = arrays.flatten_bytes(chunks)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = vocabulary.is_forced_cut[
        256 * data[:-1].astype(np.intp) + data[1:]
    ]
    is_boundary[offsets] = True

    texts = chunks.view(pa.string())
    is_one_word = pc.match_substring_regex(texts, r"^ ?[A-Za-zÀ-ÖØ-öø-ſ]+$")
    rows_to_split = np.flatnonzero(~is_one_word.to_numpy(zero_copy_only=False))
    pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    for pos, text in zip(
        offsets[rows_to_split].tolist(), texts.take(rows_to_split).to_pylist()
    ):
        for word_bytes, _ in pre_tokenizer.pre_tokenize_str(text):
            pos += len(word_bytes)
            is_boundary[pos] = True

    boundaries = np.flatnonzero(is_boundary)
    fragments = arrays.binary_column(data, boundaries).dictionary_encode()
    ids = _merge_fragments(vocabulary, fragments.dictionary).take(fragments.indices)
    ids = arrays.concatenate_lists(ids, np.searchsorted(boundaries, offsets))

    added_idx = pc.index_in(chunks, pa.array(list(vocabulary.added), pa.binary()))
    added_ids = pa.array([[id_] for id_ in vocabulary.added.values()], IDS)
    return pc.coalesce(added_ids.take(added_idx), ids)


def _merge_fragments(vocabulary: Vocabulary, fragments: pa.Array) -> pa.ListArray:
    """Run vectorized BPE, applying each fragment's lowest-rank merge on every iteration."""
    data, offsets = arrays.flatten_bytes(fragments)
    ids = vocabulary.byte_ids[data]
    keep_mask = np.ones(len(ids), bool)

    def get_merge_ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = ids[left].astype(np.int64) << 32 | ids[right]
        return vocabulary.pair_ranks[arrays.find_sorted(vocabulary.pairs, pairs)]

    # For each token of an unfinished fragment, track its position in `ids` and the rank of its
    # merge with the next token.
    pos = np.arange(len(ids))
    fragment_idx = arrays.offsets_to_row_indices(offsets)
    ranks = np.full(len(ids), _NO_MERGE)
    is_stale = np.ones(len(ids), bool)
    while len(pos):
        ranks[is_stale] = _NO_MERGE
        stale_pairs = np.flatnonzero(
            is_stale[:-1] & (fragment_idx[:-1] == fragment_idx[1:])
        )
        ranks[stale_pairs] = get_merge_ranks(pos[stale_pairs], pos[stale_pairs + 1])
        runs = arrays.run_offsets(fragment_idx)
        min_ranks = np.repeat(np.minimum.reduceat(ranks, runs[:-1]), np.diff(runs))
        is_active = min_ranks != _NO_MERGE

        merge_idx = np.flatnonzero(is_active & (ranks == min_ranks))
        # Overlapping pairs, as in "aaa", merge left to right, so take every other pair in a run.
        overlap_offsets = arrays.run_offsets(merge_idx - np.arange(len(merge_idx)))
        merge_idx = merge_idx[
            arrays.concatenate_ranges(0, np.diff(overlap_offsets)) % 2 == 0
        ]
        ids[pos[merge_idx]] = vocabulary.merged_ids[ranks[merge_idx]]
        keep_mask[pos[merge_idx + 1]] = is_active[merge_idx + 1] = False

        is_merged = np.zeros(len(pos), bool)
        is_merged[merge_idx] = True
        idx = np.flatnonzero(is_active)
        pos = pos[idx]
        fragment_idx = fragment_idx[idx]
        ranks = ranks[idx]
        is_merged = is_merged[idx]
        is_stale = is_merged | np.roll(is_merged, -1)
    return arrays.list_column(
        ids[keep_mask], arrays.lengths_to_offsets(keep_mask)[offsets]
    )
