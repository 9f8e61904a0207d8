"""Test ordinal regression parameter recovery and classifier accuracy on held-out documents."""

from random import Random

import numpy as np
import pytest

from ordertide.llm import arrays
from ordertide.llm.ordinal import fit_ordinal
from ordertide.llm.quality import grade_documents, train_quality_model
from ordertide.llm.tables import GOOD, POOR, TOXIC, read_ratings, read_table
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    numbered,
    random_text,
    with_dirty_rows,
    with_conflicting_columns,
)

RATINGS_SCHEMA = "doc_id long, grade int"


def make_rated_text(rng: Random, grade: int, n_words: int) -> str:
    """Generate synthetic text: TOXIC adds two fake insults; POOR is uppercase with "!!"."""
    words = random_text(rng, n_words).split()
    if grade == TOXIC:
        words += [f"grumble{rng.randrange(999)}" for _ in range(2)]
    return "!! ".join(words).upper() if grade == POOR else " ".join(words)


def test_fit_ordinal_recovers_true_weights_and_cutpoints():
    rng = np.random.default_rng(1)
    weights = np.array([2.0, -1.5, 1.0, 0, 0])
    cutpoints = np.array([-1.0, 0.2, 2.0])
    features = rng.random((20_000, 5)) < 0.3
    labels = np.searchsorted(
        cutpoints, features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_ordinal(
        np.nonzero(features)[1],
        arrays.lengths_to_offsets(features.sum(1)),
        labels,
        5,
        penalty=1,
    )
    assert fitted == (
        pytest.approx(weights, abs=0.1),
        pytest.approx(cutpoints, abs=0.1),
    )


def test_grades_held_out_edge_case_and_long_texts(spark):
    rng = Random(2)
    grades = dict(enumerate(rng.choices([TOXIC, POOR, GOOD], [1, 1, 4], k=900)))
    texts = {
        doc_id: make_rated_text(rng, grade, rng.randint(9, 300))
        for doc_id, grade in grades.items()
    }
    grades |= {900: TOXIC, 901: GOOD}
    texts |= {
        doc_id: make_rated_text(rng, grades[doc_id], 50_000) for doc_id in (900, 901)
    }
    ratings = [
        *list(grades.items())[:600],
        (0, grades[0]),
        (1, None),
        (None, GOOD),
        (5_000, GOOD),
    ]
    ratings = with_conflicting_columns(
        spark.createDataFrame(ratings, RATINGS_SCHEMA), "text"
    )
    model = train_quality_model(
        with_dirty_rows(make_documents(spark, texts), "grade"),
        ratings,
        max_examples=500,
    )

    unrated_df = make_documents(spark, texts).filter("doc_id >= 600")
    predictions = grade_documents(unrated_df, model, GOOD).collect()
    assert all(row.keep == (grades[row.doc_id] == GOOD) for row in predictions)
    assert all(round(row.expected_grade) == grades[row.doc_id] for row in predictions)

    edge_case_df = with_dirty_rows(
        make_documents(spark, numbered(EDGE_CASE_TEXTS)), "keep"
    )
    rows = grade_documents(edge_case_df, model, POOR).collect()
    assert len(rows) == edge_case_df.count() and all(
        0 <= row.tail_probability <= 1 for row in rows
    )
    blank_predictions = {
        (row.expected_grade, row.keep) for row in rows if not (row.text or "").strip()
    }
    assert blank_predictions == {(TOXIC, False)}


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [
        ([], (None, True)),
        ([(1, GOOD)], (1, True)),
        ([(1, GOOD), (1, POOR)], (0, False)),
    ],
)
def test_model_is_constant_with_too_few_distinct_grades(spark, ratings, expected):
    docs_df = make_documents(spark, {1: "some words", 2: "other words"})
    model = train_quality_model(docs_df, spark.createDataFrame(ratings, RATINGS_SCHEMA))
    assert (
        values(grade_documents(docs_df, model, GOOD), "tail_probability", "keep")
        == [expected] * 2
    )


def test_accuracy_on_held_out_sample_documents(spark, shop_data):
    docs_df = read_table(spark, shop_data, "documents")
    ratings_df = read_ratings(spark, shop_data)
    model = train_quality_model(docs_df, ratings_df.filter("doc_id % 4 > 0"))
    graded_df = grade_documents(
        docs_df.join(ratings_df.filter("doc_id % 4 = 0"), "doc_id"), model, GOOD
    )
    assert (
        np.mean([row.keep == (row.grade == GOOD) for row in graded_df.collect()]) > 0.9
    )
