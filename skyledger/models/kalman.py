"""Fit ARMA(2,2) by exact Gaussian likelihood, using a Kalman filter that handles missing days.

A model is ``mu, ar1, ar2, ma1, ma2``. The state holds the contribution of past values to the next two days.
Arrays are vectorised over a last axis of lanes (series-model pairs), so a task filters many countries at once.
Derivatives use complex-step differentiation (Squire and Trapp, 1998), which unlike finite differences
has no cancellation error and never leaves the stationary region.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import product
from statistics import NormalDist
from typing import NamedTuple

import numpy as np

PARAMETERS = ["mu", "ar1", "ar2", "ma1", "ma2", "sigma2"]
# The (AR, MA) orders nested in ARMA(2,2), sorted so that each follows its own submodels.
ORDERS = list(product(range(3), repeat=2))

_COMPLEX_STEP = 1e-20
_MAX_CORRELATION = 1 - 1e-4
_MAX_ITERATIONS = 80
_NUDGED_LANES_AT_ONCE = 640
_CONVERGENCE_TOLERANCE = 1e-4
_SINGULARITY_THRESHOLD = 1e12


class Lanes(NamedTuple):
    """A batch of series as ``rows x lanes`` arrays: values, an observation mask and days until the next row."""

    values: np.ndarray
    observed: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of(cls, series: Sequence[np.ndarray]) -> "Lanes":
        """Build lanes from (day number, value, observed) rows, padding shorter series with unobserved days."""
        max_length = max(map(len, series))
        days, values, observed = np.stack(
            [np.pad(rows, [(0, max_length - len(rows)), (0, 0)]) for rows in series]
        ).T
        gaps = np.maximum(np.diff(days, axis=0, append=0), 1).astype(np.int64)
        return cls(np.where(observed == 1, values, 0), observed == 1, gaps)

    def take(self, lanes: np.ndarray) -> "Lanes":
        return Lanes(*(array.take(lanes, axis=1) for array in self))


def kalman_filter(lanes: Lanes, models: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's predicted mean given earlier observations, and its variance in units of ``sigma2``."""
    mu, ar1, ar2, ma1, ma2 = models
    shock = np.array([ar1 + ma1, ar2 + ma2])
    # Stationary variance of the first state component, and its covariance with the second.
    state_var = (1 - ar2) * (shock[0] ** 2 + shock[1] ** 2) + 2 * ar1 * shock[
        0
    ] * shock[1]
    state_var /= (1 + ar2) * ((1 - ar2) ** 2 - ar1**2)
    state_cov = (ar1 * ar2 * state_var + shock[0] * shock[1]) / (1 - ar2)
    # One-day transition matrix, augmented with the covariance between the next state and today's value.
    daily_transition = np.array(
        [
            [ar1, 1 + 0 * mu, ar1 * state_var + state_cov + shock[0]],
            [ar2, 0 * mu, ar2 * state_var + shock[1]],
        ]
    )
    gaps, gap_indices = np.unique(lanes.gaps, return_inverse=True)
    transitions = np.concatenate(
        [_propagate_days(gap - 1, daily_transition) for gap in gaps.tolist()], axis=2
    )
    transition_indices = gap_indices.reshape(lanes.gaps.shape) * len(mu) + np.arange(
        len(mu)
    )

    # Covariance of the state estimate, augmented with the estimate. Both are zero before any observation.
    state, (means, variances) = np.zeros_like(daily_transition), np.empty(
        (2, *transition_indices.shape), models.dtype
    )
    for row, (value, observed, indices) in enumerate(
        zip(lanes.values, lanes.observed, transition_indices)
    ):
        means[row], variances[row] = mu + state[0, 2], 1 + state_var - state[0, 0]
        transition = transitions.take(indices, axis=2)
        state = _batch_matmul(transition, state)
        covariance = transition[:, 2] - state[:, 0]
        gain = covariance * (observed / variances[row])
        state[:, 2] += gain * (value - means[row])
        state[:, :2] = (
            _batch_matmul(state, transition[:, :2].swapaxes(0, 1))
            + gain[:, None] * covariance
        )
    return means, variances


def _batch_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply the first two columns of ``left`` by ``right`` in each lane."""
    return left[:, :1] * right[:1] + left[:, 1:2] * right[1:]


def _propagate_days(days: int, daily_transition: np.ndarray) -> np.ndarray:
    """Advance ``daily_transition`` by ``days`` more days, using repeated squaring to keep long gaps cheap."""
    result = daily_transition
    power = daily_transition[:, :2]
    for bit in range(days.bit_length()):
        result = _batch_matmul(power, result) if days >> bit & 1 else result
        power = _batch_matmul(power, power)
    return result


def fit_models(lanes: Lanes) -> np.ndarray:
    """Fit a stationary, invertible ARMA(2,2) model per lane, warm-started from the best AR(2) fit."""
    start = np.zeros((5, lanes.values.shape[1]))
    start[0], start[1] = lanes.values.sum(axis=0) / lanes.observed.sum(axis=0), 1
    ar_points, _ = _maximize_likelihood(lanes, start, _free_parameter_indices(2, 0))
    return _constrain_parameters(
        _maximize_likelihood(lanes, ar_points, _free_parameter_indices(2, 2))[0]
    )


def fit_orders(lanes: Lanes) -> dict[tuple[int, int], np.ndarray]:
    """Fit every order in ``ORDERS`` for each lane, with unused coefficients set to zero.

    Each fit starts from the best submodel with one fewer term, so adding a term never lowers the likelihood.
    """
    start = np.zeros((5, lanes.values.shape[1]))
    start[0] = lanes.values.sum(axis=0) / lanes.observed.sum(axis=0)
    fits = {(0, 0): _maximize_likelihood(lanes, start, _free_parameter_indices(0, 0))}
    for ar, ma in ORDERS[1:]:
        points, log_likelihoods = zip(
            *(
                fits[suborder]
                for suborder in [(ar - 1, ma), (ar, ma - 1)]
                if suborder in fits
            )
        )
        fits[ar, ma] = _maximize_likelihood(
            lanes,
            np.choose(np.argmax(log_likelihoods, axis=0), points),
            _free_parameter_indices(ar, ma),
        )
    return {order: _constrain_parameters(points) for order, (points, _) in fits.items()}


def _free_parameter_indices(ar: int, ma: int) -> list[int]:
    return [*range(1 + ar), *range(3, 3 + ma)]


def _constrain_parameters(points: np.ndarray) -> np.ndarray:
    """Map unconstrained points to stationary, invertible models via partial autocorrelations (Monahan, 1984)."""
    ar1, ar2, ma1, ma2 = _MAX_CORRELATION * np.tanh(points[1:])
    return np.array([points[0], ar1 * (1 - ar2), ar2, ma1 * (1 + ma2), ma2])


def _apply_complex_step(
    lanes: Lanes, points: np.ndarray, free_indices: Sequence[int]
) -> tuple[Lanes, np.ndarray]:
    """Replicate each lane once per free parameter and perturb that parameter by an imaginary step."""
    lane_indices = np.arange(points.shape[1]).repeat(len(free_indices))
    steps = np.tile(np.eye(len(points))[:, free_indices], points.shape[1])
    return (
        lanes.take(lane_indices),
        points[:, lane_indices] + 1j * _COMPLEX_STEP * steps,
    )


def _maximize_likelihood(
    lanes: Lanes, start: np.ndarray, free_indices: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Run Levenberg-Marquardt on each lane's free parameters and return the final points and log likelihoods."""
    points = start.copy()
    active = np.arange(start.shape[1])
    identity = np.eye(len(free_indices))
    (log_likelihoods, gradients, hessians), damping = _evaluate_likelihood(
        lanes, points, free_indices
    ), np.full(len(active), 1e-2)
    for _ in range(_MAX_ITERATIONS):
        damped = (
            hessians[active] * (1 + identity * damping[active, None, None])
            + 1e-9 * identity
        )
        steps = np.linalg.solve(damped, gradients[active])[:, :, 0].T
        candidates = points[:, active]
        candidates[free_indices] += steps / abs(steps[1:]).max(axis=0, initial=1)
        evaluation = _evaluate_likelihood(lanes.take(active), candidates, free_indices)
        improvements = evaluation[0] - log_likelihoods[active]
        points[:, active[improvements > 0]] = candidates[:, improvements > 0]
        for current, new in zip((log_likelihoods, gradients, hessians), evaluation):
            current[active[improvements > 0]] = new[improvements > 0]
        damping[active] *= np.where(improvements > 0, 1 / 5, 10)
        if not len(active := active[~(abs(improvements) < _CONVERGENCE_TOLERANCE)]):
            break
    return points, log_likelihoods


def _evaluate_likelihood(
    lanes: Lanes, points: np.ndarray, free_indices: Sequence[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each lane's log likelihood, gradient and approximate negative Hessian.

    The log likelihood omits a constant and has ``sigma2`` profiled out. Lanes are filtered in bounded batches,
    so many can be optimised together and share the final iterations, when few remain active.
    """
    batches = np.array_split(
        np.arange(points.shape[1]),
        math.ceil(points.shape[1] * len(free_indices) / _NUDGED_LANES_AT_ONCE),
    )
    evaluations = (
        _evaluate_likelihood_batch(lanes.take(batch), points[:, batch], free_indices)
        for batch in batches
    )
    return tuple(map(np.concatenate, zip(*evaluations)))


def _evaluate_likelihood_batch(
    lanes: Lanes, points: np.ndarray, free_indices: Sequence[int]
) -> tuple[np.ndarray, ...]:
    """Evaluate the likelihood as a sum of squares by weighting errors with the geometric mean of the variances."""
    counts, (lanes, perturbed) = lanes.observed.sum(axis=0), _apply_complex_step(
        lanes, points, free_indices
    )
    means, variances = kalman_filter(lanes, _constrain_parameters(perturbed))
    geometric_mean = np.exp(
        (lanes.observed * np.log(variances)).sum(axis=0)
        / counts.repeat(len(free_indices))
    )
    errors = (
        lanes.observed * (lanes.values - means) * np.sqrt(geometric_mean / variances)
    ).T
    errors = errors.reshape(len(counts), len(free_indices), -1)
    residuals = errors.real[:, :1]
    jacobian = errors.imag / _COMPLEX_STEP
    sigma2 = residuals @ residuals.mT / counts[:, None, None]
    return (
        -counts / 2 * np.log(sigma2.ravel()),
        -jacobian @ residuals.mT / sigma2,
        jacobian @ jacobian.mT / sigma2,
    )


def log_densities(lanes: Lanes, parameters: np.ndarray) -> np.ndarray:
    """Return each row's contribution to the log likelihood, given all six ``PARAMETERS``."""
    means, variances = kalman_filter(lanes, parameters[:5])
    variances = variances * parameters[5]
    return (
        -0.5
        * lanes.observed
        * (np.log(math.tau * variances) + (lanes.values - means) ** 2 / variances)
    )


def compute_standardised_residuals(lanes: Lanes, parameters: np.ndarray) -> np.ndarray:
    """Return standardised one-step prediction errors, which are independent under the true model even with gaps."""
    means, variances = kalman_filter(lanes, parameters[:5])
    return (lanes.values - means) / np.sqrt(variances * parameters[5])


def compute_standard_errors(
    lanes: Lanes, parameters: np.ndarray
) -> Iterator[np.ndarray | None]:
    """Yield each lane's standard errors from the outer product of gradients, or None if numerically singular."""
    num_params = len(parameters)
    gradients = (
        log_densities(*_apply_complex_step(lanes, parameters, range(num_params))).imag
        / _COMPLEX_STEP
    )
    for scores in gradients.T.reshape(-1, num_params, len(gradients)):
        norms = np.maximum(np.linalg.norm(scores, axis=1), np.finfo(float).tiny)
        information = (scores / norms[:, None]) @ (scores / norms[:, None]).T
        is_invertible = (
            np.isfinite(information).all()
            and np.linalg.cond(information) < _SINGULARITY_THRESHOLD
        )
        yield (
            np.sqrt(np.linalg.inv(information).diagonal()) / norms
            if is_invertible
            else None
        )


def with_noise_variance(lanes: Lanes, models: np.ndarray) -> np.ndarray:
    """Append the maximum likelihood estimate of ``sigma2`` to each model, giving all six ``PARAMETERS``."""
    means, variances = kalman_filter(lanes, models)
    sigma2 = (lanes.observed * (lanes.values - means) ** 2 / variances).sum(
        axis=0
    ) / lanes.observed.sum(axis=0)
    return np.vstack([models, sigma2])


def fit_exact_armas(series: Sequence[np.ndarray], coverage: float) -> list[dict]:
    """Fit each series (in ``Lanes.of`` format) and forecast its unobserved rows with central prediction intervals."""
    train = Lanes.of([rows[rows[:, 2] == 1] for rows in series])
    parameters = with_noise_variance(train, fit_models(train))
    models, sigma2 = parameters[:5], parameters[5]
    log_likelihoods = log_densities(train, parameters).sum(axis=0)

    means, variances = kalman_filter(Lanes.of(series), models)
    margins = NormalDist().inv_cdf((1 + coverage) / 2) * np.sqrt(variances * sigma2)
    fits = []
    for lane, (rows, std_errors) in enumerate(
        zip(series, compute_standard_errors(train, parameters))
    ):
        mean, margin = (
            values[np.flatnonzero(rows[:, 2] != 1), lane] for values in (means, margins)
        )
        summary = {
            "params": parameters[:, lane],
            "std_errors": std_errors,
            "log_likelihood": log_likelihoods[lane],
        }
        aic = 2 * len(PARAMETERS) - 2 * log_likelihoods[lane]
        fits.append(
            {
                **summary,
                "aic": aic,
                "forecast": mean,
                "lower": mean - margin,
                "upper": mean + margin,
            }
        )
    return fits
