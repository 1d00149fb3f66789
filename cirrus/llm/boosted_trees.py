"""Small gradient-boosted decision trees, fitted in numpy and applied as a SQL expression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass
class Split:
    """Tests ``feature <= threshold``; both sides are splits or leaf values."""

    feature: int
    threshold: float
    low: Split | float
    high: Split | float


def _grow(features: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, depth: int, rate: float) -> Split | float:
    total_g, total_h = gradient.sum(), hessian.sum() + 1.0
    best, choice = total_g ** 2 / total_h + 1e-6, None
    if depth:
        for j in range(features.shape[1]):
            for threshold in np.unique(features[:, j])[:-1]:
                low = features[:, j] <= threshold
                g, h = gradient[low].sum(), hessian[low].sum() + 1.0
                gain = g ** 2 / h + (total_g - g) ** 2 / (total_h - h + 1.0)
                if gain > best:
                    best, choice = gain, (j, float(threshold), low)
    if choice is None:
        return float(rate * total_g / total_h)
    j, threshold, low = choice
    return Split(j, threshold, _grow(features[low], gradient[low], hessian[low], depth - 1, rate),
                 _grow(features[~low], gradient[~low], hessian[~low], depth - 1, rate))


def _value(tree: Split | float, row: np.ndarray) -> float:
    while isinstance(tree, Split):
        tree = tree.low if row[tree.feature] <= tree.threshold else tree.high
    return tree


def fit(features: np.ndarray, labels: np.ndarray, trees: int = 30, depth: int = 3, rate: float = 0.4) -> list[Split | float]:
    """Trees whose summed values are the log-odds of label 1."""
    scores, found = np.zeros(len(labels)), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-scores))
        found.append(_grow(features, labels - chance, chance * (1 - chance), depth, rate))
        scores += [_value(found[-1], row) for row in features]
    return found


def scores(trees: list[Split | float], features: np.ndarray) -> np.ndarray:
    return np.array([sum(_value(t, row) for t in trees) for row in features])


def score_column(trees: list[Split | float], features: list[Column]) -> Column:
    """The trees' summed value as nested conditions over the feature columns."""

    def column(tree: Split | float) -> Column:
        if not isinstance(tree, Split):
            return F.lit(tree)
        return F.when(features[tree.feature] <= tree.threshold, column(tree.low)).otherwise(column(tree.high))

    return sum((column(t) for t in trees), F.lit(0.0))
