"""Tokenize documents and split them into pieces that fit in a training sequence."""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordertide.llm import arrays
from ordertide.llm.chunk_cache import IDS, ChunkCache
from ordertide.llm.corpus import deduplicate_documents, use_small_batches
from ordertide.llm.tokenizer_files import BYTE_TO_ALIAS, WORD_BPE, read_tokenizer
from ordertide.llm.words import is_ascii_letter, is_space

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_WORD_BATCH_SIZE = 500

# Pipeline of a tokenizer that lowercases text, drops whitespace and splits words at non-letters.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Matches words that the pipeline above neither changes nor splits.
_PLAIN_WORD = r"^ ?[a-zß-öø-ÿ]+$"


def tokenize_into_pieces(
    docs: DataFrame,
    max_tokens: int = 4096,
    tokenizer_file: str = WORD_BPE,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split only at multiples of ``max_tokens``.

    Expects ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, ``piece``
    (0-based), ``start`` (token offset in the document), ``length`` and ``ids``, packed as
    little-endian uint32. A null or empty text yields the single token ``eos_id``. Null and
    duplicate ids are handled as in :func:`~ordertide.llm.corpus.deduplicate_documents`.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    tokenizer_json = read_tokenizer(tokenizer_file)
    is_wordwise = _is_wordwise(json.loads(tokenizer_json))
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or TextEncoder(tokenizer_broadcast.value, is_wordwise)
            yield _split_into_pieces(
                batch["doc_id"], encoder.encode(batch["text"]), max_tokens, eos_id
            )

    texts = deduplicate_documents(docs.select(F.col("doc_id").cast("long"), "text"))
    return texts.mapInArrow(tokenize, _PIECE_SCHEMA)


class TextEncoder:
    """Encodes texts to token ids with ``tokenizers``, caching results per word where possible."""

    def __init__(self, tokenizer_json: str, is_wordwise: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._words = ChunkCache(self._encode_words) if is_wordwise else None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        texts = texts.fill_null("")
        if self._words is None:
            return pa.array(map(self._encode_text, texts.to_pylist()), IDS)
        # Added tokens are matched before any other step, so texts that contain one are not split.
        has_added_token = np.zeros(len(texts), bool)
        for token in self._added:
            has_added_token |= pc.match_substring(texts, token).to_numpy(
                zero_copy_only=False
            )
        data, offsets = arrays.flatten_bytes(
            pc.if_else(has_added_token, texts, pc.ascii_lower(texts))
        )
        is_letter = is_ascii_letter(data)
        is_boundary = is_space(data)
        is_boundary[1:] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        return self._words.encode(
            data, offsets, is_boundary & ~np.repeat(has_added_token, np.diff(offsets))
        )

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, passing plain ones directly to the tokenizer's model for a 4x speedup."""
        tokenize = self._tokenizer.model.tokenize

        def encode_word(word: bytes, is_plain: bool) -> list[int]:
            if not is_plain:
                return self._encode_text(word.decode())
            byte_level_word = word.lstrip().decode("latin-1").translate(BYTE_TO_ALIAS)
            return [token.id for token in tokenize(byte_level_word)]

        results = [pa.array([], IDS)]
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words.slice(start, _WORD_BATCH_SIZE)
            plain_mask = pc.match_substring_regex(batch.cast(pa.string()), _PLAIN_WORD)
            results.append(
                pa.array(
                    map(encode_word, batch.to_pylist(), plain_mask.to_pylist()), IDS
                )
            )
        return pa.concat_arrays(results)


def _is_wordwise(config: dict) -> bool:
    """Return whether encoding word by word is known to match encoding the whole text."""
    normalizers = (config["normalizer"] or {}).get("normalizers")
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers")
    return (
        normalizers == _WORDWISE_NORMALIZERS
        and pre_tokenizers == _WORDWISE_SPLITTERS
        and not config["model"].get("dropout")
        and not any(token["normalized"] for token in config["added_tokens"])
    )


def _split_into_pieces(
    doc_ids: pa.Array, id_lists: pa.Array, max_tokens: int, eos_id: int
) -> pa.RecordBatch:
    token_ids, offsets = arrays.flatten_lists(id_lists)
    token_ids = np.insert(token_ids.to_numpy(), offsets[1:], eos_id).astype("<u4")
    token_counts = np.diff(offsets) + 1
    piece_counts = -(-token_counts // max_tokens)
    rows = np.repeat(np.arange(len(token_counts)), piece_counts)
    pieces = arrays.concatenate_ranges(0, piece_counts)
    lengths = np.minimum(token_counts[rows] - pieces * max_tokens, max_tokens)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": pieces.astype(np.int32),
            "start": pieces * max_tokens,
            "length": lengths,
            "ids": arrays.binary_column(token_ids, arrays.lengths_to_offsets(lengths)),
        }
    )
