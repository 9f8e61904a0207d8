"""Document quality classifier based on ordinal regression over hashed text features."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm import arrays
from ordertide.llm.corpus import (
    deduplicate_documents,
    use_small_batches,
    with_struct_fields,
)
from ordertide.llm.ordinal import fit_ordinal, tail_probabilities
from ordertide.llm.text_features import extract_text_features
from ordertide.scratch import release, materialize_as_parquet


class QualityModel(NamedTuple):
    grades: np.ndarray
    """Grades seen in training, from worst to best."""
    cuts: np.ndarray
    """Ascending score cutpoints between adjacent grades."""
    features: np.ndarray
    """Sorted hashes of the features with a non-zero weight."""
    weights: np.ndarray


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 40_000,
    features_per_grade: int = 1024,
    penalty: float = 0.25,
) -> QualityModel:
    """Fit a model to ``ratings`` with ``doc_id`` and an integer ``grade``, where higher is better.

    Trains on at most ``max_examples`` rated documents, sampled by a hash of their ids. Spark counts
    all their features and selects the ``features_per_grade`` most overrepresented in each grade.
    Only those are passed to the solver, so these two parameters bound its memory use.

    Null ids and grades, ratings without a matching document, and blank texts are ignored. A
    document with multiple ratings gets its lowest grade. With no examples, the model has no grades.
    """
    use_small_batches(docs.sparkSession)
    docs = deduplicate_documents(docs.select("doc_id", "text"))
    grades = ratings.groupBy("doc_id").agg(F.min("grade").alias("grade")).dropna()
    sample = grades.join(docs, "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"))
    rated_docs = docs.join(F.broadcast(sample.limit(max_examples)), "doc_id")
    rated_docs = materialize_as_parquet(
        rated_docs.filter(F.col("text").rlike(r"\S")), "examples"
    )
    vocabulary = _select_features(rated_docs, features_per_grade)

    @F.arrow_udf("array<int>")
    def featurize(texts: pa.Array) -> pa.Array:
        return extract_text_features(texts, vocabulary)

    examples = rated_docs.select("grade", featurize("text").alias("features")).toArrow()
    release(rated_docs)

    distinct_grades, levels = np.unique(
        examples["grade"].to_numpy(), return_inverse=True
    )
    indices, offsets = arrays.flatten_lists(examples["features"])
    weights, cutpoints = fit_ordinal(
        indices.to_numpy(), offsets, levels, len(vocabulary), penalty
    )
    return QualityModel(
        distinct_grades, cutpoints, vocabulary[weights != 0], weights[weights != 0]
    )


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Score each row's full text, adding ``expected_grade``, ``tail_probability`` and ``keep``.

    The tail probability is ``P(grade >= min_grade)``, and ``keep`` is true when it is at least
    ``min_probability``. Rows are scored independently, so null and duplicate ids have no effect.
    Existing columns with those three names are replaced. A null or blank text gets the model's
    worst grade and is never kept. A model with no grades returns nulls and keeps every non-blank
    text.
    """

    @F.arrow_udf("expected_grade double, tail_probability double, keep boolean")
    def grade_texts(texts: pa.Array) -> pa.Array:
        return _grade_batch(model, min_grade, min_probability, texts)

    use_small_batches(docs.sparkSession)
    return with_struct_fields(docs, grade_texts("text"))


def _select_features(rated_docs: DataFrame, features_per_grade: int) -> np.ndarray:
    """Select the most overrepresented features in each grade, by the z-score of their count."""
    class_sizes = dict(rated_docs.groupBy("grade").count().collect())
    if len(class_sizes) < 2:
        return np.zeros(0, np.int32)
    counts_by_grade = [
        F.sum(F.when(F.col("grade") == grade, F.col("n"))) for grade in class_sizes
    ]
    counts = (
        rated_docs.mapInArrow(_count_features, "feature int, grade long, n long")
        .groupBy("feature")
        .agg(F.array(*counts_by_grade).alias("by_grade"), F.sum("n").alias("total"))
    )
    counts = materialize_as_parquet(counts.filter(F.col("total") > 1), "feature-counts")
    selected_features = []
    for grade_index, class_size in enumerate(class_sizes.values()):
        expected = F.col("total") * (class_size / sum(class_sizes.values()))
        z_score = (F.col("by_grade")[grade_index] - expected) / F.sqrt(expected)
        top_features = (
            counts.filter(z_score > 0)
            .orderBy(z_score.desc(), "feature")
            .limit(features_per_grade)
        )
        selected_features += [
            row.feature for row in top_features.select("feature").collect()
        ]
    release(counts)
    return np.unique(np.array(selected_features, np.int32))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features, offsets = arrays.flatten_lists(extract_text_features(batch["text"]))
        grades = np.repeat(batch["grade"].to_numpy().astype(np.int64), np.diff(offsets))
        packed_keys, counts = np.unique(
            grades << 32 | features.to_numpy(), return_counts=True
        )
        columns = {
            "feature": packed_keys.astype(np.int32),
            "grade": packed_keys >> 32,
            "n": counts,
        }
        yield pa.record_batch(columns)


def _grade_batch(
    model: QualityModel, min_grade: int, min_probability: float, texts: pa.Array
) -> pa.StructArray:
    features = extract_text_features(texts, model.features)
    has_words = features.is_valid().to_numpy(zero_copy_only=False)
    if len(model.grades):
        indices, offsets = arrays.flatten_lists(features)
        scores = np.bincount(
            arrays.offsets_to_row_indices(offsets), model.weights[indices], len(texts)
        )
        tail_probs_by_level = tail_probabilities(scores, model.cuts)
        tail_probs_by_level[~has_words, 1:] = 0
        expected_grade = -np.diff(tail_probs_by_level) @ model.grades
        tail_probability = tail_probs_by_level[
            :, np.searchsorted(model.grades, min_grade)
        ]
        keep = has_words & (tail_probability >= min_probability)
    else:
        expected_grade = tail_probability = pa.nulls(len(texts), pa.float64())
        keep = has_words
    field_names = ["expected_grade", "tail_probability", "keep"]
    return pa.StructArray.from_arrays(
        [expected_grade, tail_probability, keep], field_names
    )
