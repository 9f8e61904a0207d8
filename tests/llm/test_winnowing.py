"""Test winnowing against a rolling-hash, sliding-minimum reference and its detection guarantee."""

from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F

from ordertide.llm.winnowing import (
    BASE,
    MODULUS,
    format_fingerprint,
    jaccard_similarity,
    winnow,
    with_fingerprints,
)
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    numbered,
    random_text,
    with_dirty_rows,
)


def reference_fingerprints(
    text: str | None, k: int, window_size: int
) -> list[tuple[int, int]]:
    words = plain.words(text and text.lower())
    symbols = [xxhash.xxh64_intdigest(word.encode(), 42) >> 34 for word in words]
    symbols += [0] * (k - len(symbols) if symbols else 0)
    hashes, rolling_hash = [], 0
    for position, symbol in enumerate(symbols):
        outgoing_symbol = symbols[position - k] if position >= k else 0
        rolling_hash = (
            rolling_hash * BASE + symbol - outgoing_symbol * BASE**k
        ) % MODULUS
        hashes += [rolling_hash] * (position >= k - 1)
    positions = range(len(hashes))
    windows = (
        positions[start : start + window_size]
        for start in positions[: max(len(hashes) - window_size + 1, 1)]
    )
    min_positions = {
        min(reversed(window), key=hashes.__getitem__) for window in windows
    }
    return [(hashes[position], position) for position in sorted(min_positions)]


@pytest.mark.parametrize(("k", "window"), [(5, 4), (1, 1), (2, 7), (6, 3)])
def test_fingerprints_match_reference_for_dirty_rows_long_texts_and_ties(
    spark, k, window
):
    rng = Random(k)
    texts_with_ties = [
        random_text(rng, length, vocabulary=2) for length in (*range(14), 300)
    ]
    docs_df = with_dirty_rows(
        make_documents(
            spark,
            numbered([*EDGE_CASE_TEXTS, *texts_with_ties, random_text(rng, 20_000)]),
        )
    )
    rows = with_fingerprints(
        docs_df.withColumn("fingerprint", F.lit(0)), k, window
    ).collect()
    assert len(rows) == docs_df.count()
    assert all(
        row.fingerprint == reference_fingerprints(row.text, k, window) for row in rows
    )


def test_detects_and_locates_shared_passage_at_guarantee_threshold(spark):
    rng = Random(3)
    passages = [random_text(rng, 8) for _ in range(200)]
    pairs = [
        [f"{random_text(rng, n)} {passage} {random_text(rng, 9)}" for n in (3, 20)]
        for passage in passages
    ]
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    for a, b in pairs_df.select(winnow("a"), winnow("b")).collect():
        assert {(hash_, position + 17) for hash_, position in a} & set(b)


def test_jaccard_similarity_reflects_text_overlap(spark):
    first, second, third = (random_text(Random(seed), 2_000) for seed in range(3))
    pairs = [
        (first, first.upper()),
        (f"{first} {second}", f"{first} {third}"),
        (first, second),
    ]
    pairs_df = spark.createDataFrame(
        [*pairs, (None, " "), (None, "word")], "a string, b string"
    )
    similarities = [
        score
        for (score,) in pairs_df.select(
            jaccard_similarity(winnow("a"), winnow("b"))
        ).collect()
    ]
    assert similarities == [1, pytest.approx(1 / 3, abs=0.03), 0, 1, 0]


def test_formats_fingerprints_as_text(spark):
    text = random_text(Random(4), 30)
    formatted = (
        spark.range(1).select(format_fingerprint(winnow(F.lit(text)))).first()[0]
    )
    assert formatted == " ".join(
        f"{hash_:X}@{position}"
        for hash_, position in reference_fingerprints(text, 5, 4)
    )
