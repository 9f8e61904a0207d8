"""Test that substring dedup removes exactly the words in n-grams seen in an earlier document."""

from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ordertide.llm.factors import find_long_factors
from ordertide.llm.substring_dedup import remove_repeated_passages
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    numbered,
    random_text,
    with_dirty_rows,
)

TEXT_STRATEGY = st.lists(st.sampled_from("abc"), max_size=40).map(" ".join)


def compute_factors(text: str, blocks: list[str], min_words: int) -> list[tuple]:
    references = pa.array(blocks, pa.binary())
    factors = find_long_factors(
        pa.array([text]), references, np.array([0, len(blocks)]), min_words
    )
    return [tuple(factor) for factor in factors[1:].T.tolist()]


def assert_matches_reference(result_df, texts: dict, min_words: int) -> dict:
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert {
        id_: plain.words(row.text) for id_, row in rows_by_id.items()
    } == plain.deduplicate_words(texts, min_words)
    for doc_id, row in rows_by_id.items():
        doc_words = plain.words(texts[doc_id])
        covered_positions = set()
        for start, length, source_id, source_start in row.spans:
            source_words = plain.words(texts[source_id])[
                source_start : source_start + length
            ]
            assert (
                source_id < doc_id and doc_words[start : start + length] == source_words
            )
            covered_positions.update(range(start, start + length))
        assert (row.n_words, row.n_removed) == (len(doc_words), len(covered_positions))
        assert row.spans or row.text == texts[doc_id]
    return rows_by_id


@settings(deadline=None)
@given(TEXT_STRATEGY, st.lists(TEXT_STRATEGY, max_size=3), st.integers(1, 5))
def test_factors_are_longest_matches_and_cover_every_matching_ngram(
    text, blocks, min_words
):
    words, covered_positions = text.split(), set()
    for start, length, block, block_start in compute_factors(text, blocks, min_words):
        assert (
            words[start : start + length]
            == blocks[block].split()[block_start:][:length]
        )
        extended_match = " ".join([*words, "end"][start : start + length + 1])
        assert length >= min_words and not any(
            extended_match in block for block in blocks
        )
        covered_positions.update(range(start, start + length))
    expected_words = plain.deduplicate_words(
        dict(enumerate([*blocks, text])), min_words
    )[len(blocks)]
    assert [
        word for position, word in enumerate(words) if position not in covered_positions
    ] == expected_words


def test_finds_ngram_spanning_factor_boundary():
    assert compute_factors("a b c d e f", ["a b c d", "x c d e"], 3) == [
        (0, 4, 0, 0),
        (2, 3, 1, 1),
    ]


def test_dedup_handles_dirty_rows_and_long_texts(spark):
    rng = Random(4)
    long_text = random_text(rng, 40_000)
    passage = random_text(rng, 13)
    texts = numbered(
        [
            *EDGE_CASE_TEXTS,
            "again " * 20,
            long_text,
            apply_random_edits(rng, long_text, 20),
        ]
    )
    texts |= {
        -103: f"{passage} twice {passage}",
        -102: f" before\n{passage.replace(' ', chr(9))}\n\nafter  it ",
        -101: passage.rpartition(" ")[0],
        -100: passage.upper(),
    }
    result_df = remove_repeated_passages(
        with_dirty_rows(make_documents(spark, texts), "spans", "n_words", "block")
    )

    rows_by_id = assert_matches_reference(result_df, texts, 13)
    assert (
        rows_by_id[-102].text == " before\nafter  it "
        and rows_by_id[-102].block == "extra"
    )
    assert result_df.columns.count("spans") == result_df.columns.count("n_words") == 1


def test_dedup_handles_frequent_passage_and_overlapping_matches(spark, as_if_large):
    rng = Random(5)
    passage = random_text(rng, 150)
    texts_with_passage = [
        f"{random_text(rng, n)} {apply_random_edits(rng, passage, n % 3)}"
        for n in range(60)
    ]
    texts = numbered(
        texts_with_passage + [random_text(rng, 200, vocabulary=3) for _ in range(40)]
    )
    assert_matches_reference(
        remove_repeated_passages(make_documents(spark, texts), min_words=8), texts, 8
    )
