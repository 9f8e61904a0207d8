"""Ordinal regression with a cumulative logit link: ``P(level > k) = sigmoid(score - cutpoint[k])``.

All levels share one score, the sum of a row's feature weights, and differ only in their ordered
cutpoints (McCullagh, "Regression Models for Ordinal Data", 1980).
"""

from itertools import pairwise

import numpy as np

from ordertide.llm import arrays

_MAX_NEW_FEATURES = 24
_SWEEPS = 4
_MAX_ITERATIONS = 60
_MIN_GAIN = 0.002
_RIDGE = 0.005


def tail_probabilities(scores: np.ndarray, cutpoints: np.ndarray) -> np.ndarray:
    """Return ``P(level >= k)`` for each score, for ``k`` from 0 to one past the last level."""
    return _sigmoid(scores[:, None] - np.concatenate([[-np.inf], cutpoints, [np.inf]]))


def fit_ordinal(
    features: np.ndarray,
    offsets: np.ndarray,
    levels: np.ndarray,
    n_features: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and cutpoints by maximum likelihood with an L1 ``penalty``.

    Row ``i`` has the distinct ``features[offsets[i]:offsets[i + 1]]``. Levels must be contiguous.
    Coordinate descent starts from zero weights and adds the features that best explain the
    residuals to the active set, a few at a time. Most weights stay zero, so long texts do not
    accumulate noise.
    """
    solver = _CoordinateDescentSolver(levels)
    rows_by_feature = _group_rows_by_feature(features, offsets, n_features)
    weights, cost = np.zeros(n_features), np.inf
    for _ in range(_MAX_ITERATIONS):
        gradients, _ = solver.derivatives(slice(None))
        gains = np.array(
            [_gain(gradients[rows], penalty) for rows in rows_by_feature]
        ) * (weights == 0)
        new_features = [
            feature
            for feature in np.argsort(-gains)[:_MAX_NEW_FEATURES]
            if gains[feature] > 0
        ]
        active_features = [*np.flatnonzero(weights), *new_features]
        for _ in range(_SWEEPS):
            for feature in active_features:
                weights[feature] = solver.move_weight(
                    weights[feature], rows_by_feature[feature], penalty
                )
            solver.move_cuts()
        previous_cost = cost
        cost = solver.loss() + penalty * np.abs(weights).sum()
        if cost >= (1 - _MIN_GAIN) * previous_cost:
            break
    return weights, solver.bounds[1:-1]


def _group_rows_by_feature(
    features: np.ndarray, offsets: np.ndarray, n_features: int
) -> list[np.ndarray]:
    """Group row indices by feature, using a row-by-row counting sort to avoid large temporaries."""
    counts = np.zeros(n_features, np.int64)
    np.add.at(counts, features, 1)
    starts = arrays.lengths_to_offsets(counts)
    rows = np.empty(len(features), np.int32)
    write_positions = starts.copy()
    for row, (start, end) in enumerate(pairwise(offsets)):
        row_features = features[start:end]
        rows[write_positions[row_features]] = row
        write_positions[row_features] += 1
    return [rows[start:end] for start, end in pairwise(starts)]


def _gain(gradients: np.ndarray, penalty: float) -> float:
    """Return the normalized amount by which a feature's absolute gradient exceeds the penalty."""
    return (abs(gradients.sum()) - penalty) / np.sqrt(gradients @ gradients + 1)


class _CoordinateDescentSolver:
    """Tracks row scores and cutpoints, applying Newton steps to one parameter at a time."""

    def __init__(self, levels: np.ndarray):
        cdf = np.cumsum(np.bincount(levels))[:-1] / max(len(levels), 1)
        self.bounds = np.concatenate([[-np.inf], np.log(cdf / (1 - cdf)), [np.inf]])
        self._levels = levels
        self._scores = np.zeros(len(levels))

    def loss(self) -> float:
        """Return the negative log-likelihood of all rows."""
        lower, upper = (
            _sigmoid(self.bounds[self._levels + n] - self._scores) for n in (0, 1)
        )
        return -np.log(np.maximum(upper - lower, 1e-15)).sum()

    def derivatives(self, rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and second derivatives of each row's loss with respect to its score."""
        levels = self._levels[rows]
        scores = self._scores[rows]
        p_below = _sigmoid(self.bounds[levels] - scores)
        p_above = _sigmoid(scores - self.bounds[levels + 1])
        return p_above - p_below, p_above * (1 - p_above) + p_below * (1 - p_below)

    def move_weight(self, weight: float, rows: np.ndarray, penalty: float) -> float:
        gradients, curvatures = self.derivatives(rows)
        curvature = curvatures.sum() + _RIDGE
        newton_weight = weight - (gradients.sum() + _RIDGE * weight) / curvature
        soft_thresholded = np.sign(newton_weight) * max(
            abs(newton_weight) - penalty / curvature, 0
        )
        new_weight = min(max(soft_thresholded, weight - 1), weight + 1)
        self._scores[rows] += new_weight - weight
        return new_weight

    def move_cuts(self) -> None:
        for index in range(1, len(self.bounds) - 1):
            gradient, curvature = 0.0, _RIDGE
            gaps = np.diff(self.bounds[index - 1 : index + 2])
            for level, sign, gap in zip((index - 1, index), (-1, 1), gaps):
                scores = self._scores[self._levels == level]
                p_tail = _sigmoid(sign * (self.bounds[index] - scores))
                gap_term = np.exp(-gap) / -np.expm1(-gap)
                gradient += sign * (p_tail.sum() + len(scores) * gap_term)
                curvature += (p_tail * (1 - p_tail)).sum() + len(scores) * gap_term * (
                    1 + gap_term
                )
            # Limit the step to half the gap to each neighbour so the cutpoints stay ordered.
            max_decrease, max_increase = np.minimum(gaps / 2, 1)
            self.bounds[index] += np.clip(
                -gradient / curvature, -max_decrease, max_increase
            )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
