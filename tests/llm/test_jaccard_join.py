"""Tests that the Jaccard join finds the same links as a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordertide.llm import arrays, signature_tree
from ordertide.llm import jaccard_join as jaccard_join_module
from ordertide.llm.jaccard_join import jaccard_join
from ordertide.llm.signature_tree import Level, find_similar_pairs, build_token_bitmaps
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    numbered,
    random_text,
    with_dirty_rows,
)


def assert_matches_reference(result_df, texts: dict, *options: int) -> None:
    expected = [
        (doc_id, *stats)
        for doc_id, stats in plain.jaccard_clusters(texts, *options).items()
    ]
    assert sorted(result_df.collect()) == sorted(
        row[: len(result_df.columns)] for row in expected
    )


def make_leaf_level(token_sets: list[set]) -> Level:
    sizes = np.array([len(token_set) for token_set in token_sets])
    tokens = np.array([token for token_set in token_sets for token in token_set])
    return Level(
        build_token_bitmaps(tokens, arrays.lengths_to_offsets(sizes)), sizes, sizes
    )


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=2), st.integers(1, 100)
)
def test_signature_tree_matches_brute_force(token_sets, threshold_percent):
    expected_pairs = {
        (a, b)
        for a, b in combinations(range(len(token_sets)), 2)
        if 100 * len(token_sets[a] & token_sets[b])
        >= threshold_percent * len(token_sets[a] | token_sets[b])
    }
    level = make_leaf_level(token_sets)
    mid = len(token_sets) // 2
    assert sorted(zip(*find_similar_pairs(level, None, threshold_percent))) == sorted(
        expected_pairs
    )

    left, right = (
        Level(*(field[part] for field in level))
        for part in (slice(mid), slice(mid, None))
    )
    a, b = find_similar_pairs(left, right, threshold_percent)
    assert set(zip(a, b + mid)) == {(a, b) for a, b in expected_pairs if a < mid <= b}


def test_disjoint_sets_are_pruned_at_internal_nodes(monkeypatch):
    comparison_counts = []
    original_common_bits = signature_tree.common_bits
    monkeypatch.setattr(
        signature_tree,
        "common_bits",
        lambda *args: comparison_counts.append(len(args[2]))
        or original_common_bits(*args),
    )
    duplicate_sets = [
        set(range(20 * (n // 2), 20 * (n // 2) + 20)) for n in range(1_024)
    ]
    assert (
        len(find_similar_pairs(make_leaf_level(duplicate_sets), None, 80)[0]) == 512
        and sum(comparison_counts) < 4_000
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_handles_dirty_rows_transitive_links_and_threshold_boundary(spark, count_links):
    rng = Random(2)
    words = random_text(rng, 200).split()
    long_text = random_text(rng, 60_000)
    boundary_texts = [" ".join(words[:length]) for length in (104, 84, 83, 67)]
    chained_texts = [" ".join(words[start : start + 90]) for start in range(60, 110, 8)]
    duplicates = [random_text(rng, 30)] * 5
    texts = numbered(
        [
            *EDGE_CASE_TEXTS,
            *boundary_texts,
            *chained_texts,
            *duplicates,
            long_text,
            apply_random_edits(rng, long_text, 50),
        ]
    )

    docs_df = with_dirty_rows(
        make_documents(spark, texts), "copies", "blocks", "component_id"
    )
    result_df = jaccard_join(docs_df, count_links=count_links)

    assert result_df.columns == [
        "doc_id",
        "n_shingles",
        "component_id",
        *["n_links"] * count_links,
    ]
    assert_matches_reference(result_df, texts)


@pytest.mark.parametrize("count_links", [False, True])
def test_finds_all_links_across_tiles(request, spark, monkeypatch, count_links):
    if count_links:
        request.getfixturevalue("as_if_large")
    monkeypatch.setattr("ordertide.llm.jaccard_join._TILE_SETS", 4)
    rng = Random(3)
    original = random_text(rng, 60)
    near_duplicates = [
        apply_random_edits(rng, original[rng.randrange(60) :], n % 7)
        for n in range(120)
    ]
    small_vocab_texts = [
        random_text(rng, rng.randrange(14), vocabulary=3) for _ in range(200)
    ]
    texts = numbered(near_duplicates + small_vocab_texts)
    assert_matches_reference(
        jaccard_join(make_documents(spark, texts), 3, 70, count_links), texts, 3, 70
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr("ordertide.llm.jaccard_join._TILE_SETS", 200)
    join_spy = Mock(wraps=jaccard_join_module._join_tile_pairs)
    monkeypatch.setattr(jaccard_join_module, "_join_tile_pairs", join_spy)
    rng = Random(4)
    original = random_text(rng, 150)
    texts = numbered(
        [apply_random_edits(rng, original, rng.choice([1, 2, 5])) for _ in range(9_000)]
    )

    component_sizes_df = (
        jaccard_join(make_documents(spark, texts)).groupBy("component_id").count()
    )

    assert max(count for _, count in component_sizes_df.collect()) > 6_000
    for (tiled_df, _), _ in join_spy.call_args_list:
        assert (
            tiled_df.count() < 2 * tiled_df.select("block", "doc_id").distinct().count()
        )
