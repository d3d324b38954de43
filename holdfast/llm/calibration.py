"""Probability calibration for model scores."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsotonicCurve:
    """Non-decreasing piecewise linear curve, defined by its knots and constant outside them."""

    scores: list[float]
    probabilities: list[float]

    @classmethod
    def fit(cls, points: Iterable[tuple[float, float, int]]) -> IsotonicCurve:
        """Fit with pool adjacent violators (PAVA) on (distinct score, label sum, count) points."""
        pools: list[tuple[float, float, float, int]] = []
        for score, total, count in sorted(points):
            low = score
            while pools and pools[-1][2] * count >= total * pools[-1][3]:
                low, _, prev_total, prev_count = pools.pop()
                total, count = total + prev_total, count + prev_count
            pools.append((low, score, total, count))
        knots = {
            score: total / count
            for low, high, total, count in pools
            for score in (low, high)
        }
        return cls(list(knots), list(knots.values()))

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities)
