"""Optimal piecewise linear segmentation using PELT changepoint detection (Killick, Fearnhead and Eckley, 2012)."""

import math
from typing import NamedTuple

import numpy as np

from skyledger.functions.columns import EPSILON

# Each segment adds a slope, an intercept and a changepoint.
_PARAMS_PER_SEGMENT = 3
_MIN_VARIANCE = 0.01


class Line(NamedTuple):
    """A least-squares line: slope per day, fitted value on the first day and residual sum of squares."""

    slope: float
    start_level: float
    residual_sum: float

    @classmethod
    def through(cls, days: np.ndarray, values: np.ndarray) -> "Line":
        x, y = days - days.mean(), values - values.mean()
        slope = x @ y / (x @ x)
        return cls(slope, values.mean() + slope * x[0], ((y - slope * x) ** 2).sum())


def segment_penalty(days: np.ndarray, values: np.ndarray) -> float:
    """Return the BIC (Schwarz) penalty per segment, estimating noise variance from a linear fit to the whole series."""
    variance = Line.through(days, values).residual_sum / len(days)
    return _PARAMS_PER_SEGMENT * math.log(len(days)) * max(variance, _MIN_VARIANCE)


def find_segment_bounds(
    days: np.ndarray, values: np.ndarray, penalty: float, min_size: int
) -> list[int]:
    """Return the segment boundaries, from 0 to n, that minimise the squared residuals plus ``penalty`` per segment.

    Each segment has at least ``min_size`` rows, which must be 2 or more. Ties prefer fewer segments and
    then earlier changepoints, which is why the search runs backwards from the last row.
    """
    n = len(days)
    # For each suffix of the series: the minimum cost, its segment count and the end of its first segment.
    costs, (segment_counts, best_ends) = np.append(np.full(n, np.inf), 0), np.zeros(
        (2, n + 1), int
    )
    sums = np.zeros((5, n + 1))
    pruned_at = np.full(n + 1, -n)
    candidate_ends = np.array([n])
    for start in range(n - 1, -1, -1):
        candidate_ends = candidate_ends[pruned_at[candidate_ends] < start + min_size]
        # Accumulate relative to each segment's last row, so large dates or outliers elsewhere do not reduce precision.
        x = days[start] - days[candidate_ends - 1]
        y = values[start] - values[candidate_ends - 1]
        sums[:, candidate_ends] += [x, y, x * x, x * y, y * y]
        if start + min_size > n:
            continue
        valid_ends = candidate_ends[candidate_ends >= start + min_size]
        (x, y, xx, xy, yy), sizes = sums[:, valid_ends], valid_ends - start
        total_costs = (
            yy
            - y * y / sizes
            - (xy - x * y / sizes) ** 2 / (xx - x * x / sizes)
            + costs[valid_ends]
        )
        tied_ends = valid_ends[total_costs < total_costs.min() * (1 + 1e-13) + EPSILON]
        best_ends[start] = tied_ends[
            np.lexsort([tied_ends, segment_counts[tied_ends]])[0]
        ]
        costs[start], segment_counts[start] = (
            total_costs.min() + penalty,
            segment_counts[best_ends[start]] + 1,
        )
        # Splitting never increases the residuals, so an end that costs more than splitting here can be pruned
        # for all earlier starts that leave room for a minimum-size segment before this row.
        pruned_ends = valid_ends[total_costs > costs[start] + EPSILON]
        pruned_at[pruned_ends], candidate_ends = np.maximum(
            pruned_at[pruned_ends], start
        ), np.append(candidate_ends, start)
    bounds = [0]
    while bounds[-1] < n:
        bounds.append(int(best_ends[bounds[-1]]))
    return bounds
