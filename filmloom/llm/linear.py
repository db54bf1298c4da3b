"""Hashed sparse features, linear support vector machines and their calibration.

Features are computed and scored in tasks. Fitting sees only a bounded number of examples.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from filmloom.llm.ragged import Ragged, run_starts

FEATURE_BITS = 16
N_FEATURES = 1 << FEATURE_BITS
# A row of features is stored as a binary of these.
FEATURE = np.dtype([("column", "<u2"), ("value", "<f2")])
# One example in this many calibrates a classifier and does not train it.
CALIBRATION_STRIDE = 5
# With fewer examples of a class, none can be spared, and calibration reuses the training examples.
MIN_EXAMPLES_TO_SPLIT = 50
# This many items are counted at a time, however long their text is.
_BLOCK_ITEMS = 1 << 20


def _low_bits(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(np.uint16).astype(np.uint32)


def _count_distinct(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like `np.unique` with counts, but sorting `cells` in place."""
    cells.sort()
    starts = run_starts(cells)
    counts = np.empty(len(starts))
    np.subtract(starts[1:], starts[:-1], out=counts[:-1])
    counts[-1:] = len(cells) - starts[-1:]
    return cells.take(starts), counts


def count_features(
    items: Ragged, columns_of: Callable[[np.ndarray], np.ndarray] = _low_bits
) -> Ragged:
    """Rows of unit length: the square root of each column's share of a row's mentions.

    There are fewer than 2^16 rows. Each item mentions one or more columns, by default its low bits.
    `columns_of` gives them as a new uint32 array, with a row per mention and a column per item.
    """
    found = []
    row_bits = np.arange(len(items), dtype=np.uint32) << FEATURE_BITS
    for start in range(0, max(len(items.values), 1), _BLOCK_ITEMS):
        block = items.values[start : start + _BLOCK_ITEMS]
        cells = columns_of(block)
        cells |= np.repeat(
            row_bits, np.diff(items.offsets.clip(start, start + len(block)))
        )
        found.append(_count_distinct(cells.ravel()))
    cells, counts = found[0]
    if len(found) > 1:
        cells, counts = map(np.concatenate, zip(*found))
        cells, places = np.unique(cells, return_inverse=True)
        counts = np.bincount(places, counts)

    mentions = Ragged.of_rows(counts, cells >> FEATURE_BITS, len(items))
    counts /= mentions.sums().repeat(mentions.lengths)
    features = np.empty(len(cells), FEATURE)
    features["column"] = cells
    features["value"] = np.sqrt(counts, out=counts)
    return mentions.with_values(features)


def deserialize_features(binaries: pa.Array) -> Ragged:
    """The rows of features that `Ragged.to_bytes` has stored."""
    return Ragged.of_bytes(binaries, FEATURE)


def compute_margins(features: Ragged, weights: np.ndarray) -> np.ndarray:
    """A row of margins for each row of `features`, with a column for each row of `weights`."""
    places = features.values["column"].astype(np.intp)
    values = features.values["value"].astype(np.float32)
    sums = [features.with_values(row.take(places) * values).sums() for row in weights]
    return np.column_stack(sums) + weights[:, N_FEATURES]


def fit_svm(
    features: Ragged, positive: np.ndarray, cost: float = 10.0, epochs: int = 8
) -> np.ndarray:
    """The weights, and last the intercept, that minimise the regularised squared hinge loss.

    This is dual coordinate descent, from Hsieh et al., "A dual coordinate descent method for
    large-scale linear SVM" (2008). Examples far beyond the margin rest until the last pass.
    """
    rows = list(features)
    signs = np.where(positive, 1.0, -1.0).tolist()
    weights = np.zeros(N_FEATURES + 1)
    duals = [0.0] * len(rows)
    slack = 1 / (2 * cost)
    resting = np.zeros(len(rows), bool)
    random = np.random.default_rng(0)
    for epoch in range(epochs):
        for i in random.permutation(
            np.flatnonzero(~resting | (epoch in (1, epochs - 1)))
        ):
            places = rows[i]["column"]
            values = rows[i]["value"].astype(np.float64)
            margin = signs[i] * (weights.take(places) @ values + weights[N_FEATURES])
            gradient = margin - 1 + slack * duals[i]
            if step := max(-duals[i], -gradient / (values @ values + 1 + slack)):
                duals[i] += step
                weights[places] += step * signs[i] * values
                weights[N_FEATURES] += step * signs[i]
            resting[i] = duals[i] == 0 and margin > 1.5
    return weights.astype(np.float32)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Log-odds as probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


class Calibration(NamedTuple):
    """A logistic curve from a few raw scores to log-odds."""

    slopes: np.ndarray
    intercept: float

    def log_odds(self, scores: np.ndarray) -> np.ndarray:
        """The log-odds of each row of `scores`."""
        return (scores * self.slopes).sum(axis=1) + self.intercept


def calibrate(
    scores: np.ndarray,
    positive: np.ndarray,
    weight: np.ndarray | float = 1.0,
    ridge: float = 1e-3,
) -> Calibration:
    """Platt's scaling, whose softened targets keep the curve finite for separable classes."""
    n_positive = positive.sum()
    n_negative = (~positive).sum()
    target = np.where(
        positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([scores, np.ones(len(scores))])

    def loss(curve: np.ndarray) -> float:
        log_odds = design @ curve
        errors = weight * (np.logaddexp(0, log_odds) - target * log_odds)
        return errors.sum() + ridge * (curve @ curve) / 2

    curve = np.zeros(design.shape[1])
    for _ in range(50):
        chance = sigmoid(design @ curve)
        gradient = design.T @ (weight * (chance - target)) + ridge * curve
        curvature = (design.T * (weight * chance * (1 - chance))) @ design
        step = np.linalg.solve(curvature + ridge * np.eye(len(curve)), gradient)
        curve = min((curve - step / 4**shrink for shrink in range(5)), key=loss)
        if np.abs(step).max() < 1e-6:
            break
    return Calibration(curve[:-1], float(curve[-1]))


def fit_calibrated_svm(
    features: Ragged, positive: np.ndarray, trusted: np.ndarray | None = None
) -> np.ndarray:
    """Like `fit_svm`, but scaled so that a margin is the log-odds of the positive class.

    Only `trusted` examples, by default all, take part in the calibration.
    """
    trusted = np.ones(len(features), bool) if trusted is None else trusted
    calibrating = np.flatnonzero(trusted)
    training = np.arange(len(features))
    classes = [np.flatnonzero(trusted & (positive == side)) for side in (False, True)]
    if min(map(len, classes)) >= MIN_EXAMPLES_TO_SPLIT:
        calibrating = np.concatenate(
            [members[::CALIBRATION_STRIDE] for members in classes]
        )
        training = np.setdiff1d(training, calibrating)
    weights = fit_svm(features.take(training), positive[training])
    curve = calibrate(
        compute_margins(features.take(calibrating), weights[None]),
        positive[calibrating],
    )
    weights *= curve.slopes[0]
    weights[N_FEATURES] += curve.intercept
    return weights
