"""Calibrate classifier margins into probabilities and select decision thresholds.

Both steps use all held-out candidates. Spark aggregates them, so only a histogram of bounded size is collected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipelake.llm.common.learning import sigmoid

_BINS_PER_UNIT, _MAX_MARGIN = 20, 50

# Candidate thresholds, sorted by distance from 0.5 so that ties resolve to the closest one.
_THRESHOLDS = np.array(
    sorted(np.arange(100) / 100, key=lambda threshold: abs(threshold - 0.5))
)


def compute_margin_histogram(candidates: DataFrame) -> pd.DataFrame:
    """Count `positives` and `negatives` among candidates (`kind`, `margin`, `label`) by `kind` and `margin` bin.

    Bins are labeled by their lower edge, so the histogram never overestimates the recall at a threshold.
    """
    clipped_margin = F.greatest(
        F.least("margin", F.lit(_MAX_MARGIN)), F.lit(-_MAX_MARGIN)
    )
    bins = candidates.groupBy(
        "kind",
        (F.floor(clipped_margin * _BINS_PER_UNIT) / _BINS_PER_UNIT).alias("margin"),
    )
    counts = bins.agg(
        F.count_if("label").alias("positives"),
        F.count_if(~F.col("label")).alias("negatives"),
    )
    return counts.toArrow().to_pandas().sort_values(["kind", "margin"])


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic mapping from margins to probabilities (Platt, 1999)."""

    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(cls, histogram: pd.DataFrame) -> Calibration:
        """Fit with Newton's method, using label smoothing to keep the slope finite for separable classes.

        If either class is missing from the histogram, margins are used directly as log-odds.
        """
        margins, positives, negatives = (
            histogram[name].to_numpy() for name in ("margin", "positives", "negatives")
        )
        if not (positives.any() and negatives.any()):
            return cls()
        smoothed_targets = positives * (positives.sum() + 1) / (
            positives.sum() + 2
        ) + negatives / (negatives.sum() + 2)
        inputs = np.array([margins, np.ones(len(margins))])
        counts = positives + negatives
        coefficients = np.zeros(2)
        for _ in range(50):
            predicted = sigmoid(coefficients @ inputs)
            hessian = (
                inputs * counts * predicted * (1 - predicted)
            ) @ inputs.T + 1e-3 * np.eye(2)
            coefficients -= np.linalg.solve(
                hessian, inputs @ (counts * predicted - smoothed_targets)
            )
        return cls(*coefficients.tolist())

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.intercept)


def best_f_threshold(histogram: pd.DataFrame, beta: float) -> float:
    """Return the `probability` threshold that maximizes F-beta, weighting recall `beta` times as much as precision."""
    true_positives, false_positives = _count_accepted_by_threshold(histogram)
    scores = true_positives / np.maximum(
        beta**2 * histogram["positives"].sum() + true_positives + false_positives, 1
    )
    return float(_THRESHOLDS[scores.argmax()])


def recall_threshold(histogram: pd.DataFrame, recall: float) -> float:
    """Return the highest `probability` threshold that achieves the target `recall`, capped at 0.5."""
    true_positives, _ = _count_accepted_by_threshold(histogram)
    return float(
        min(
            _THRESHOLDS[true_positives >= recall * histogram["positives"].sum()].max(),
            0.5,
        )
    )


def _count_accepted_by_threshold(
    histogram: pd.DataFrame,
) -> tuple[np.ndarray, np.ndarray]:
    """Count the true positives and false positives at each threshold."""
    is_accepted = histogram["probability"].to_numpy() >= _THRESHOLDS[:, None]
    return (
        is_accepted @ histogram["positives"].to_numpy(),
        is_accepted @ histogram["negatives"].to_numpy(),
    )
