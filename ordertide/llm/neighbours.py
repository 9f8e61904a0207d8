"""Maximum inner-product search using random rotation and one-bit quantization.

The estimator and its error bound follow Gao and Long, "RaBitQ" (2024). Each vector's residual from
the centroid is randomly rotated and stored as sign bits with two correction scalars. A search
estimates every inner product from these codes, and computes the exact value only when the estimate
plus its error bound could reach the top k. Queries and codes are compared in bounded-size blocks.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm import arrays
from ordertide.llm.corpus import (
    hash_partition_id,
    get_shuffle_partitions,
    use_small_batches,
)
from ordertide.scratch import materialize_as_parquet

_BLOCK_ELEMENTS = 2**22
_CELLS_PER_STEP = 2**19

_CODE_SCHEMA = "bits binary, scale double, error double"
_MATCH_SCHEMA = "query_id long, vec_id long, score double"


class Quantizer(NamedTuple):
    centre: np.ndarray
    rotation: np.ndarray
    """Matrix with orthonormal rows that maps a vector to one dimension per code bit."""

    def encode(self, vectors: np.ndarray) -> pa.StructArray:
        """Quantize vectors so ``scale * <q @ rotation, signs>`` estimates ``<q, v - centre>``.

        The standard deviation of the estimate is at most ``error * |q|``.
        """
        rotated = (vectors - self.centre) @ self.rotation
        n_bits = rotated.shape[1]
        squared_norm = (rotated**2).sum(axis=1)
        l1_norm = np.abs(rotated).sum(axis=1)
        scale = squared_norm / np.maximum(l1_norm, np.finfo(float).tiny)
        error = np.sqrt(np.maximum(n_bits * scale**2 - squared_norm, 0) / (n_bits - 1))
        packed = np.packbits(rotated > 0, axis=1)
        bits = arrays.binary_column(
            packed.ravel(), np.arange(len(vectors) + 1) * packed.shape[1]
        )
        return pa.StructArray.from_arrays(
            [bits, scale, error], ["bits", "scale", "error"]
        )


@dataclass(frozen=True)
class OneBitIndex:
    """An index of valid vectors and their codes, materialized in the shared scratch directory.

    Vectors and queries need ``vec_id`` and ``embedding``; other columns are ignored. A row is
    dropped if its id is null, or if its vector is null, zero, or has a null or non-finite
    component. Shorter vectors are treated as zero-padded. For duplicate ids, the lexicographically
    greatest vector is kept.
    """

    quantizer: Quantizer
    codes: DataFrame
    size: int

    @classmethod
    def build(
        cls, vectors: DataFrame, min_bits: int = 256, seed: int = 0
    ) -> "OneBitIndex":
        """Build the index with one bit per dimension and at least ``min_bits`` bits per vector."""
        use_small_batches(vectors.sparkSession)
        components = _filter_valid_vectors(vectors).select(F.posexplode("embedding"))
        means = components.groupBy("pos").agg(F.avg("col")).collect()
        centroid = np.array([mean for _, mean in sorted(means)] or [0.0])
        n_bits = -(-max(min_bits, len(centroid)) // 64) * 64
        basis, _ = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(n_bits, len(centroid)))
        )
        quantizer = Quantizer(centroid, basis.T)

        @F.arrow_udf(_CODE_SCHEMA)
        def quantize(embeddings: pa.Array) -> pa.Array:
            return quantizer.encode(_to_matrix(embeddings, len(centroid)))

        encoded = _deduplicate_by_id(_filter_valid_vectors(vectors)).withColumn(
            "code", quantize("embedding")
        )
        codes = materialize_as_parquet(
            encoded.select("vec_id", "embedding", "code.*"), "codes"
        )
        return cls(quantizer, codes, codes.count())

    def search(
        self, queries: DataFrame, k: int = 20, deviations: float = 2.5
    ) -> DataFrame:
        """Find the ``k`` nearest neighbours of each query.

        Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. The score is the exact
        inner product in double precision, with ties broken by the smaller id. A query never matches
        its own id, and matches all other vectors if there are fewer than ``k``. The error bound is
        ``deviations`` standard deviations: a neighbour is missed only if its score is
        underestimated by more than that. Returns no rows if the queries or the index are empty.
        """
        queries = materialize_as_parquet(
            _deduplicate_by_id(_filter_valid_vectors(queries)), "queries"
        )
        rows_per_block = max(_BLOCK_ELEMENTS // self.quantizer.rotation.shape[1], k)
        min_blocks = math.isqrt(get_shuffle_partitions(queries.sparkSession) - 1) + 1
        n_query_blocks = max(min_blocks, -(-queries.count() // rows_per_block))
        n_code_blocks = max(min_blocks, -(-self.size // rows_per_block))

        def group_by_tile(
            df: DataFrame,
            block_col: str,
            n_blocks: int,
            replica_col: str,
            n_replicas: int,
        ):
            df = df.withColumn(
                block_col, hash_partition_id(n_blocks, "vec_id").cast("int")
            )
            df = df.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
            )
            return df.groupBy("query_block", "code_block")

        query_groups = group_by_tile(
            queries, "query_block", n_query_blocks, "code_block", n_code_blocks
        )
        candidates = _limit_duplicate_vectors(self.codes, k + 1)
        code_groups = group_by_tile(
            candidates, "code_block", n_code_blocks, "query_block", n_query_blocks
        )
        search_tile = partial(_search_tile, self.quantizer, k, deviations)
        matches = query_groups.cogroup(code_groups).applyInArrow(
            search_tile, _MATCH_SCHEMA
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = matches.withColumn("rank", F.row_number().over(rank_window))
        return ranked.filter(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return df.filter(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: F.abs(x) < math.inf)
        & F.exists("embedding", lambda x: x != 0)
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _limit_duplicate_vectors(codes: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest ids per distinct vector, since ties favour smaller ids.

    Spark applies the window group limit in each task before the shuffle, so heavily duplicated
    vectors do not skew a partition.
    """
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        codes.withColumn("turn", row_number)
        .filter(F.col("turn") <= max_copies)
        .drop("turn")
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to rows of a float64 matrix, zero-padded or truncated to ``dimensions``.

    Truncation is safe because components beyond the index's dimensions would be multiplied by zero.
    """
    values, offsets = arrays.flatten_lists(embeddings)
    lengths = np.minimum(np.diff(offsets), dimensions)
    matrix = np.zeros((len(lengths), dimensions))
    has_value = np.arange(dimensions) < lengths[:, None]
    matrix[has_value] = values.to_numpy()[
        arrays.concatenate_ranges(offsets[:-1], lengths)
    ]
    return matrix


def _search_tile(
    quantizer: Quantizer, k: int, deviations: float, queries: pa.Table, codes: pa.Table
) -> pa.Table:
    matches = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(codes):
        block = _CodeBlock(quantizer, codes)
        query_ids = queries["vec_id"].to_numpy()
        vectors = _to_matrix(queries["embedding"], len(quantizer.centre))
        batch_size = _CELLS_PER_STEP // len(codes) + 1
        for start in range(0, len(query_ids), batch_size):
            batch = slice(start, start + batch_size)
            matches.append(
                block.nearest(query_ids[batch], vectors[batch], k, deviations)
            )
    columns = [np.concatenate(column) for column in zip(*matches)]
    return pa.table(columns, ["query_id", "vec_id", "score"])


class _CodeBlock:
    """A block of the index, held in memory by a single task."""

    def __init__(self, quantizer: Quantizer, codes: pa.Table):
        self._quantizer = quantizer
        self._ids = codes["vec_id"].to_numpy()
        self._vectors = _to_matrix(codes["embedding"], len(quantizer.centre))
        self._scale = codes["scale"].to_numpy()
        self._error = codes["error"].to_numpy()
        bits = np.unpackbits(arrays.flatten_bytes(codes["bits"])[0]).reshape(
            len(codes), -1
        )
        self._signs = 2 * bits.astype(np.float32) - 1

    def nearest(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, deviations: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, vector ids and scores for each query's top ``k`` in this block."""
        norms = np.hypot.reduce(queries, axis=1, initial=0)
        norms[norms == 0] = 1
        unit_queries = queries / norms[:, None]
        rotated = (unit_queries @ self._quantizer.rotation).astype(np.float32)
        estimates = (rotated @ self._signs.T) * self._scale
        estimates += (unit_queries @ self._quantizer.centre)[:, None]
        is_not_self = query_ids[:, None] != self._ids

        # Score the top 2k estimates exactly and use the k-th best score as the pruning threshold.
        is_candidate = is_not_self
        if len(self._ids) > 2 * k:
            shortlist = np.argpartition(
                np.where(is_not_self, -estimates, np.inf), 2 * k
            )[:, : 2 * k]
            rows = np.repeat(np.arange(len(query_ids)), 2 * k)
            scores = self._scores(queries, rows, shortlist.ravel()).reshape(
                shortlist.shape
            )
            threshold = np.sort(scores)[:, -k] / norms
            tolerance = 1e-6 * np.abs(threshold)
            is_candidate &= (
                estimates + deviations * self._error >= (threshold - tolerance)[:, None]
            )
            is_candidate[rows, shortlist.ravel()] = True

        rows, columns = np.nonzero(is_candidate)
        scores = self._scores(queries, rows, columns)
        order = np.lexsort((self._ids[columns], -scores, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        return query_ids[rows[top_k]], self._ids[columns[top_k]], scores[top_k]

    def _scores(
        self, queries: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        scores = np.empty(len(rows))
        batch_size = _CELLS_PER_STEP // queries.shape[1] + 1
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            scores[batch] = (queries[rows[batch]] * self._vectors[columns[batch]]).sum(
                axis=1
            )
        return scores
