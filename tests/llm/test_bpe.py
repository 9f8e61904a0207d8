"""Tests that BPE encoding and decoding match the ``tokenizers`` library."""

from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ordertide.llm.bpe import (
    BytePairCodec,
    decode_batch,
    encode_batches,
    load_vocabulary,
)
from ordertide.llm.chunk_cache import IDS
from ordertide.llm.queries import byte_pair_round_trip
from ordertide.llm.tokenizer_files import BYTE_BPE, WORD_BPE, read_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_TEXT_STRATEGY,
    make_documents,
    numbered,
    with_dirty_rows,
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_tokenizer(BYTE_BPE))


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(read_tokenizer(BYTE_BPE))


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encode_matches_reference_tokenizer(library, vocabulary):
    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1),
        st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1),
    )
    def check_round_trip(first_batch, second_batch):
        batches = [
            pa.array(texts, pa.string()) for texts in (first_batch, second_batch)
        ]
        encoded = pa.concat_arrays(list(encode_batches(vocabulary, batches)))
        assert encoded.to_pylist() == [
            encode_token_ids(library, text) for text in first_batch + second_batch
        ]
        assert (
            decode_batch(vocabulary, encoded).to_pylist() == first_batch + second_batch
        )

    check_round_trip()


def test_decode_matches_reference_tokenizer(library, vocabulary):
    rng = Random(9)
    id_sequences = [
        rng.choices([*range(90, 260), 50_256, 60_000], k=n) for n in range(99)
    ]
    decoded = decode_batch(
        vocabulary, pa.array([*id_sequences, None, [None, -1]], IDS)
    ).to_pylist()
    assert decoded == [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_sequences),
        "",
        "",
    ]


def test_forced_boundaries_never_split_tokens(vocabulary):
    token_byte_pairs = {
        t[i : i + 2]
        for t in vocabulary.tokens[:-1].to_pylist()
        for i in range(len(t) - 1)
    }
    non_boundary_pairs = {
        pair.to_bytes(2) for pair in range(2**16) if not vocabulary.is_forced_cut[pair]
    }
    assert (
        non_boundary_pairs == token_byte_pairs
        and b"th" in non_boundary_pairs
        and b"qz" not in non_boundary_pairs
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="plain byte-level"):
        load_vocabulary(read_tokenizer(WORD_BPE))


def test_handles_dirty_rows_and_long_texts(spark, library):
    rng = Random(10)
    long_texts = [
        "".join(rng.choices(alphabet, k=100_000))
        for alphabet in ("ACGT", "aeiqzx", " ")
    ]
    docs_df = with_dirty_rows(
        make_documents(spark, numbered(EDGE_CASE_TEXTS + long_texts)), "ids"
    )
    codec = BytePairCodec(spark)
    rows = docs_df.select(
        "text", codec.encode("text"), codec.decode(codec.encode("text"))
    ).collect()
    assert len(rows) == docs_df.count()
    assert all(
        ids == encode_token_ids(library, text) and decoded == (text or "")
        for text, ids, decoded in rows
    )


def test_sample_documents_match_reference(spark, shop_data, sample_texts, library):
    expected = []
    for doc_id, text in sorted(sample_texts.items()):
        ids = encode_token_ids(library, text)
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert sorted(byte_pair_round_trip(spark, shop_data).collect()) == expected
