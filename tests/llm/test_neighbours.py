"""Test one-bit quantization error bounds and search recall against brute-force search."""

import math

import numpy as np
import pytest

from ordertide.llm import arrays
from ordertide.llm.neighbours import OneBitIndex, Quantizer
from ordertide.llm.queries import nearest_embeddings
from tests.builders import read_rows
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(result_df, vectors: dict, query_ids, k: int) -> float:
    """Validate scores and ranking, then return recall@k against the exact nearest neighbours."""
    rows, hits = sorted(result_df.collect()), 0
    for query_id in query_ids:
        scores = {
            id_: vector @ vectors[query_id]
            for id_, vector in vectors.items()
            if id_ != query_id
        }
        query_rows = [row for row in rows if row.query_id == query_id]
        assert [row.rank for row in query_rows] == list(range(1, k + 1))
        assert query_rows == sorted(
            query_rows, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in query_rows] == pytest.approx(
            [scores[r.vec_id] for r in query_rows], 1e-12
        )
        exact_top_k = sorted(scores, key=lambda id_: (-scores[id_], id_))[:k]
        hits += len({row.vec_id for row in query_rows} & set(exact_top_k))
    assert len(rows) == k * len(query_ids)
    return hits / len(rows)


def test_estimates_are_unbiased_and_within_error_bound():
    rng = np.random.default_rng(1)
    vectors = rng.normal(3, 1, (4_000, 48))
    query = rng.normal(size=48)
    quantizer = Quantizer(
        vectors.mean(0), np.linalg.qr(rng.normal(size=(128, 48)))[0].T
    )
    codes = quantizer.encode(vectors)

    signs = (
        2.0
        * np.unpackbits(arrays.flatten_bytes(codes.field("bits"))[0]).reshape(-1, 128)
        - 1
    )
    estimates = codes.field("scale").to_numpy() * (signs @ (query @ quantizer.rotation))
    errors = estimates - (vectors - quantizer.centre) @ query
    normalized_errors = errors / (
        codes.field("error").to_numpy() * np.linalg.norm(query)
    )
    assert (
        abs(normalized_errors.mean()) < 0.1
        and (np.abs(normalized_errors) > 2.5).mean() < 0.0125
    )


def test_recall_with_clusters_varying_norms_and_duplicate_vectors(spark, as_if_large):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(10, 24))[rng.integers(10, size=3_000)]
    points = (points + rng.normal(0, 0.3, points.shape)) * rng.lognormal(
        0, 0.5, (3_000, 1)
    )
    points[::3] = points[0]
    vectors_df = spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA)
    result_df = OneBitIndex.build(vectors_df).search(
        vectors_df.filter("vec_id % 50 = 0"), k=10
    )
    assert (
        compute_recall(result_df, dict(enumerate(points)), range(0, 3_000, 50), 10)
        > 0.98
    )


def test_search_avoids_shuffling_duplicate_vectors(spark, as_if_large, tasks):
    embedding_expr = "array(IF(id = 7, 2D, 1D), 1D) AS embedding"
    vectors_df = spark.range(30_000).selectExpr("id AS vec_id", embedding_expr)
    result_df = OneBitIndex.build(vectors_df).search(
        vectors_df.filter("vec_id IN (1, 29999)"), k=3
    )

    with tasks() as task_metrics:
        rows = sorted(result_df.collect())

    assert [(row.query_id, row.vec_id) for row in rows] == [
        *((1, id_) for id_ in (7, 0, 2)),
        *((29_999, id_) for id_ in (7, 0, 1)),
    ]
    assert sum(task.shuffled_rows for task in task_metrics) < 200


def test_search_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (2, [2.0]),
        (4, [-1e150, 0.0]),
    ]
    rows = [
        *valid_rows,
        (3, [0.0, 1.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "score", "rank", "bits"
    )
    result_df = OneBitIndex.build(vectors_df).search(
        vectors_df.filter("vec_id = 1 OR vec_id >= 10")
    )
    assert sorted(result_df.collect()) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1e150),
    ]


def test_recall_on_sample_embeddings(spark, shop_data):
    rows = read_rows(shop_data, "embeddings")
    vectors = {row["vec_id"]: np.array(row["embedding"]) for row in rows}
    query_ids = [id_ for id_ in vectors if id_ % 20 == 0]
    assert (
        compute_recall(nearest_embeddings(spark, shop_data), vectors, query_ids, 20)
        > 0.98
    )
