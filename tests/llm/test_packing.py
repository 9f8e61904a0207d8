"""Test token IDs against the tokenizers library and packing against best-fit decreasing."""

import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordertide.llm.packing import assemble_sequences, pack_best_fit, plan_best_fit
from ordertide.llm.pieces import TextEncoder, tokenize_into_pieces
from ordertide.llm.queries import packed_documents
from ordertide.llm.tokenizer_files import BYTE_BPE, WORD_BPE, read_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_TEXT_STRATEGY,
    make_documents,
    numbered,
    random_text,
    with_dirty_rows,
    with_conflicting_columns,
)


def reference_sequence_lengths(piece_lengths, capacity: int) -> list[int]:
    sequence_lengths = []
    for length in sorted(piece_lengths, reverse=True):
        best_fit = max(
            (used for used in sequence_lengths if used + length <= capacity), default=0
        )
        if best_fit:
            sequence_lengths.remove(best_fit)
        sequence_lengths.append(best_fit + length)
    return sorted(sequence_lengths)


def validated_sequence_lengths(placements) -> list[int]:
    """Assert that pieces have no overlaps or gaps, then return the sorted sequence lengths."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


def reference_pieces(texts: dict, tokenizer_file: str, max_length: int) -> dict:
    tokenizer = Tokenizer.from_str(read_tokenizer(tokenizer_file))
    pieces = {}
    for doc_id, text in texts.items():
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), max_length)):
            piece_tokens = token_ids[start : start + max_length]
            pieces[doc_id, piece_index, start, len(piece_tokens)] = (
                piece_tokens.tobytes()
            )
    return pieces


@given(st.lists(st.integers(1, 16), max_size=120), st.integers(16, 33))
def test_plan_matches_best_fit_decreasing(lengths, capacity):
    placements = [
        (
            step.first_sequence + sequence_index,
            step.offset + slot * step.length,
            step.length,
        )
        for step in plan_best_fit(Counter(lengths), capacity)
        for piece_index in range(step.end_rank - step.first_rank)
        for sequence_index, slot in [divmod(piece_index, step.per_sequence)]
    ]
    assert validated_sequence_lengths(placements) == reference_sequence_lengths(
        lengths, capacity
    ) and len(placements) == len(lengths)


def test_per_word_encoding_matches_full_text_encoding():
    word_encoder, full_text_encoder = (
        TextEncoder(read_tokenizer(WORD_BPE), by_word) for by_word in (True, False)
    )

    @settings(deadline=None, max_examples=300)
    @given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1).map(pa.array))
    def assert_same_token_ids(texts):
        assert word_encoder.encode(texts) == full_text_encoder.encode(texts)

    assert_same_token_ids()


@pytest.mark.parametrize("file", [WORD_BPE, BYTE_BPE])
def test_packing_handles_dirty_rows_long_texts_and_skewed_lengths(
    spark, as_if_large, file
):
    boundary_texts = ["a " * n_words for n_words in (62, 63, 64, 127)]
    texts = numbered(
        [
            *EDGE_CASE_TEXTS,
            *boundary_texts,
            random_text(Random(11), 5_000),
            *["same length"] * 80,
        ]
    )
    pieces_df = tokenize_into_pieces(
        with_dirty_rows(make_documents(spark, texts), "ids", "length"), 64, file
    )
    packed_df = pack_best_fit(
        with_conflicting_columns(pieces_df, "rank", "lane", "offset", "first_rank"), 64
    )

    rows = packed_df.orderBy("sequence_id", "offset").collect()
    assert {tuple(row[:4]): row.ids for row in rows} == reference_pieces(
        texts, file, 64
    )
    placements = [(row.sequence_id, row.offset, row.length) for row in rows]
    assert validated_sequence_lengths(placements) == reference_sequence_lengths(
        [row.length for row in rows], 64
    )
    sequences = assemble_sequences(packed_df).orderBy("sequence_id").collect()
    assert b"".join(row.ids for row in sequences) == b"".join(row.ids for row in rows)
    assert rows[0].rank == "extra"


@pytest.mark.parametrize("length", [None, 0, 9])
def test_invalid_piece_length_raises(spark, length):
    pieces_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(0).alias("piece")
    )
    with pytest.raises(ValueError, match="1 pieces"):
        pack_best_fit(pieces_df.withColumn("length", F.lit(length).cast("long")), 8)


def test_packed_sample_documents_match_reference(spark, shop_data, sample_texts):
    rows = packed_documents(spark, shop_data).collect()
    expected_pieces = reference_pieces(sample_texts, WORD_BPE, 4096)
    assert {row[:5] for row in rows} == {
        (*piece, zlib.crc32(ids)) for piece, ids in expected_pieces.items()
    }
    placements = [(row.sequence_id, row.offset, row.length) for row in rows]
    assert validated_sequence_lengths(placements) == reference_sequence_lengths(
        [row.length for row in rows], 4096
    )
