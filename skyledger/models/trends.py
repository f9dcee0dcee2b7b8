"""Piecewise linear trend with sparse changepoints, fitted jointly with seasonality (Taylor and Letham, 2018).

The model starts with many candidate knots, and a Laplace prior shrinks most slope changes to exactly zero.
"""

import numpy as np

from skyledger.models.series import build_fourier_terms

KNOTS = 25
DAYS_PER_YEAR = 365.25

# Exclude knots from the last 20% of rows, where too few observations would determine the forecast slope.
_KNOT_RANGE = 0.8
_MIN_VARIANCE = 0.01
_MAX_ITERATIONS = 200


def lasso(gram: np.ndarray, moments: np.ndarray, penalty: float) -> np.ndarray:
    """Minimise ``w @ gram @ w / 2 - moments @ w + penalty * sum(abs(w))`` with an active-set method and return w.

    Adjacent knots are so highly correlated that coordinate descent would need thousands of passes.
    """
    weights, signs = np.zeros((2, len(moments)))
    for _ in range(_MAX_ITERATIONS):
        neg_gradient = np.where(signs == 0, moments - gram @ weights, 0)
        if abs(neg_gradient[entering := abs(neg_gradient).argmax()]) <= penalty * (
            1 + 1e-6
        ):
            break
        signs[entering] = np.sign(neg_gradient[entering])
        while len(active := np.flatnonzero(signs)):
            target = np.linalg.solve(
                gram[np.ix_(active, active)], (moments - penalty * signs)[active]
            )
            sign_flips = target * signs[active] < 0
            step_sizes = (
                weights[active[sign_flips]] / (weights[active] - target)[sign_flips]
            )
            weights[active] += step_sizes.min(initial=1) * (target - weights[active])
            if not sign_flips.any():
                break
            leaving = active[sign_flips][step_sizes.argmin()]
            weights[leaving] = signs[leaving] = 0
    return weights


def fit_sparse_trend(days: np.ndarray, values: np.ndarray, prior_scale: float) -> dict:
    """Fit the model and return the ``additive_components`` columns, ``noise_variance`` and the L1 ``penalty``.

    ``prior_scale`` is the scale of the prior on slope changes, relative to the maximum absolute value divided
    by the series' time span. The first day is also a knot, so the trend can be completely flat. Requires at
    least two days and finite values.
    """
    knots = days[np.linspace(0, _KNOT_RANGE * (len(days) - 1), KNOTS).astype(int)]
    seasons, ridge_penalties = build_fourier_terms(days)
    design = np.column_stack([np.ones(len(days)), *seasons.values()])
    targets = np.column_stack(
        [np.maximum(days[:, None] - knots, 0) / DAYS_PER_YEAR, values]
    )
    # The level and seasonal coefficients are linear in the trend residuals, so solve once and project them out.
    projection = np.linalg.solve(
        design.T @ design + np.diag([0.0, *ridge_penalties]), design.T @ targets
    )
    gram = targets.T @ (targets - design @ projection)

    scale = (
        prior_scale * max(abs(values).max(), 1) * DAYS_PER_YEAR / (days[-1] - days[0])
    )
    weights = np.append(np.zeros(KNOTS), 1)
    variance = np.inf
    for _ in range(_MAX_ITERATIONS):
        prev_variance = variance
        variance = max(weights @ gram @ weights / len(days), _MIN_VARIANCE)
        slope_changes = lasso(gram[:-1, :-1], gram[:-1, -1], variance / scale)
        weights[:-1] = -slope_changes
        if variance > prev_variance * (1 - 1e-9):
            break
    level, *coefs = np.split(
        projection @ weights,
        np.cumsum([1, *(terms.shape[1] for terms in seasons.values())]),
    )
    trend = {
        "level": level[0],
        "knots": knots,
        "bends": slope_changes,
        "penalty": variance / scale,
    }
    return {**trend, **dict(zip(seasons, coefs)), "noise_variance": variance}
