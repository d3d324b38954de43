"""Maximum-likelihood Weibull fit to one group's customer counts per whole month of tenure."""

from collections.abc import Callable

import numpy as np
import pandas as pd

BISECTION_ITERATIONS = 56
# The search interval for ln(shape) is [-LOG_SHAPE_RANGE, LOG_SHAPE_RANGE].
LOG_SHAPE_RANGE = 20.0
# Prevents float overflow and underflow in hazards and their products with customer counts.
MAX_EXPONENT = 600.0


def fit_group(counts: pd.DataFrame) -> pd.DataFrame:
    """Fit one group's ``tenure``, ``customers`` and ``churned`` columns and return a single row."""
    sorted_counts = counts.sort_values("tenure")[["tenure", "customers", "churned"]]
    shape, scale = fit(*sorted_counts.to_numpy(float).T)
    totals = counts.groupby("acq_taxonomy", as_index=False)[
        ["customers", "churned"]
    ].sum()
    return totals.assign(shape=shape, scale=scale)


def fit(
    tenure: np.ndarray, customers: np.ndarray, churned: np.ndarray
) -> tuple[float, float]:
    """Estimate shape and scale from customer and churn counts by last observed tenure.

    With the cumulative hazard H(t) = exp(shape * ln t - offset), each customer adds -H(T) to the
    log-likelihood and each churn adds ln(1 - exp(H(T) - H(T + 1))). The log-likelihood is concave in
    shape and offset, so its maximum is where both partial derivatives change sign. Bisection finds
    that point even for heavily skewed counts.
    """
    has_positive_tenure = tenure > 0
    log_start = np.log(np.maximum(tenure, 1))
    log_end = np.log(tenure + 1)

    def shape_gradient(shape: float) -> tuple[float, float]:
        """Return a value with the sign of the shape gradient at the optimal offset, and that offset."""
        # Fraction of H(T + 1) that accrues in the churn month.
        hazard_fraction = np.where(
            has_positive_tenure, -np.expm1(shape * (log_start - log_end)), 1
        )

        def gradient_terms(offset: float) -> tuple[np.ndarray, np.ndarray]:
            """Return per-tenure terms for churn (raises the hazard) and survival (lowers it)."""
            hazard_increment = np.minimum(
                hazard_fraction * _clipped_exp(shape * log_end - offset), MAX_EXPONENT
            )
            cumulative_hazard = has_positive_tenure * _clipped_exp(
                shape * log_start - offset
            )
            return (
                churned * hazard_increment / np.expm1(hazard_increment),
                customers * cumulative_hazard,
            )

        def offset_gradient(offset: float) -> float:
            churn_terms, survival_terms = gradient_terms(offset)
            return survival_terms.sum() - churn_terms.sum()

        offset = _find_root(
            offset_gradient, -MAX_EXPONENT, shape * log_end.max() + MAX_EXPONENT
        )
        churn_terms, survival_terms = gradient_terms(offset)
        log_churn = log_start + (log_end - log_start) / hazard_fraction
        return (
            np.average(log_churn, weights=churn_terms)
            - np.average(log_start, weights=survival_terms),
            offset,
        )

    shape = np.exp(
        _find_root(
            lambda log_shape: shape_gradient(np.exp(log_shape))[0],
            -LOG_SHAPE_RANGE,
            LOG_SHAPE_RANGE,
        )
    )
    return float(shape), float(np.exp(shape_gradient(shape)[1] / shape))


def _find_root(func: Callable[[float], float], low: float, high: float) -> float:
    """Find a root by bisection. ``func`` must be positive at ``low`` and negative at ``high``."""
    for _ in range(BISECTION_ITERATIONS):
        middle = (low + high) / 2
        low, high = (middle, high) if func(middle) > 0 else (low, middle)
    return (low + high) / 2


def _clipped_exp(exponent: np.ndarray) -> np.ndarray:
    return np.exp(np.minimum(np.maximum(exponent, -MAX_EXPONENT), MAX_EXPONENT))
