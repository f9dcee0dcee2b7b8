"""Hyperparameter search with the tree-structured Parzen estimator (Bergstra et al., 2011).

Trials run in rounds so that one Spark job can evaluate many configurations in a single scan. A configuration
is a point in the unit hypercube, and each hyperparameter maps its coordinate to a value.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import numpy as np

from skyledger.operators.splits import SEED

_GOOD_TRIAL_FRACTION = 0.2
_NUM_CANDIDATES = 24
_BANDWIDTH = 0.15
_EFFECT_KNOTS = np.linspace(0, 1, 5)


@dataclass(frozen=True)
class LogRange:
    """A log-uniform range with values rounded to three significant digits."""

    low: float
    high: float

    def value(self, quantile: float) -> float:
        return float(f"{self.low * (self.high / self.low) ** quantile:.3g}")


@dataclass(frozen=True)
class OrdinalChoice:
    """A discrete set of options, ordered so that adjacent options behave similarly."""

    options: Sequence[Any]

    def value(self, quantile: float) -> Any:
        return self.options[
            min(int(quantile * len(self.options)), len(self.options) - 1)
        ]


@dataclass
class Trial:
    """A hyperparameter configuration and its error on each evaluated fold."""

    search_round: int
    point: np.ndarray
    params: dict[str, Any]
    errors: list[float] = field(default_factory=list)
    pruned: bool = False

    @property
    def error(self) -> float | None:
        """Mean error across folds, or None if the trial was pruned or any fold's error is NaN."""
        return (
            None
            if self.pruned or np.isnan(self.errors).any()
            else float(np.mean(self.errors))
        )

    def standing(self) -> tuple[int, float]:
        """Return a best-first sort key. Pruned trials rank below those that completed more folds."""
        return -len(self.errors), float(np.nan_to_num(np.mean(self.errors), nan=np.inf))


@dataclass(frozen=True)
class Study:
    """A cross-validated hyperparameter search.

    ``rate`` takes configurations and 1-based fold numbers, and returns ``configurations x folds`` errors.
    """

    space: Mapping[str, LogRange | OrdinalChoice]
    rate: Callable[[list[dict[str, Any]], Sequence[int]], np.ndarray]
    folds: int
    seed: int = SEED

    def random_search(self, num_trials: int) -> list[Trial]:
        """Sample configurations uniformly and evaluate them on all folds at once.

        For a given seed, a shorter search is a prefix of a longer one.
        """
        trials = [
            self._trial(0, point)
            for point in np.random.default_rng(self.seed).random(
                (num_trials, len(self.space))
            )
        ]
        self._advance(trials, range(1, self.folds + 1))
        return trials

    def adaptive_search(self, num_trials: int, round_size: int) -> list[Trial]:
        """Run one round of random search, then rounds of TPE proposals with median pruning.

        A trial is pruned at the first fold where its error exceeds the median of the completed
        trials from earlier rounds. Its remaining folds are never fitted.
        """
        history = self.random_search(min(num_trials, round_size))
        while len(history) < num_trials:
            medians = np.median(
                [trial.errors for trial in history if not trial.pruned], axis=0
            )
            running = proposed = self._propose(
                history, min(num_trials - len(history), round_size)
            )
            for fold, median in enumerate(medians, 1):
                self._advance(running, [fold])
                for trial in running:
                    trial.pruned = bool(fold < self.folds and trial.errors[-1] > median)
                running = [trial for trial in running if not trial.pruned]
            history += proposed
        return history

    def importances(self, trials: Sequence[Trial]) -> dict[str, float]:
        """Return each hyperparameter's share of the error variance over the search space, largest first.

        Importances are the main effects of an additive model with a piecewise linear term per hyperparameter.
        The model also has an intercept per fold, so pruned trials contribute the folds they completed.
        """
        results = [
            (*trial.point, fold, error)
            for trial in trials
            for fold, error in enumerate(trial.errors)
        ]
        *coordinates, folds, errors = np.array(
            [row for row in results if not math.isnan(row[-1])] or results
        ).T
        fold_indicators = folds[:, None] == np.arange(self.folds)
        design = np.hstack(
            [*map(_piecewise_linear_basis, coordinates), fold_indicators]
        )
        penalties = np.diag(
            [0.1] * (design.shape[1] - self.folds) + [1e-9] * self.folds
        )
        coefs = np.linalg.solve(
            design.T @ design + penalties, design.T @ np.nan_to_num(errors)
        )[: -self.folds]
        variances = (
            coefs.reshape(len(self.space), -1)
            @ _piecewise_linear_basis(np.linspace(0, 1, 101)).T
        ).var(axis=1)
        shares = (
            variances / variances.sum()
            if variances.any()
            else np.full(len(self.space), 1 / len(self.space))
        )
        return dict(sorted(zip(self.space, shares.tolist()), key=lambda item: -item[1]))

    def _trial(self, search_round: int, point: np.ndarray) -> Trial:
        params = {
            name: domain.value(quantile)
            for (name, domain), quantile in zip(self.space.items(), point)
        }
        return Trial(search_round, point, params)

    def _advance(self, trials: Sequence[Trial], folds: Sequence[int]) -> None:
        for trial, errors in zip(
            trials,
            self.rate([trial.params for trial in trials], folds) if trials else [],
        ):
            # Round so that floating-point noise from the summation order does not affect the search.
            trial.errors += [float(f"{error:.10g}") for error in errors]

    def _propose(self, history: Sequence[Trial], num_trials: int) -> list[Trial]:
        """Sample candidates near the good trials and select those with the best good-to-bad density ratio.

        Earlier proposals in the round are treated as bad trials, so the round does not cluster in one region.
        """
        search_round = history[-1].search_round + 1
        ranked = sorted(history, key=Trial.standing)
        rng = np.random.default_rng([self.seed, search_round])
        num_good = math.ceil(_GOOD_TRIAL_FRACTION * len(history))
        for _ in range(num_trials):
            good_points, bad_points = np.split(
                np.array([trial.point for trial in ranked]), [num_good]
            )
            points = _sample_kde(good_points, _NUM_CANDIDATES, rng)
            ranked_points = points[
                np.argsort(
                    _kde_density(bad_points, points) / _kde_density(good_points, points)
                )
            ]
            candidates, seen_params = [
                self._trial(search_round, point) for point in ranked_points
            ], [t.params for t in ranked]
            ranked.append(
                next(
                    (trial for trial in candidates if trial.params not in seen_params),
                    candidates[0],
                )
            )
        return ranked[len(history) :]


def _bandwidth(centers: np.ndarray) -> float:
    """Return the kernel bandwidth, which shrinks with the number of centers according to Scott's rule."""
    return _BANDWIDTH * len(centers) ** (-1 / (centers.shape[1] + 4))


def _sample_kde(
    centers: np.ndarray, num_samples: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample points from the distribution defined by ``_kde_density``."""
    kernel_indices = rng.integers(len(centers) + 1, size=num_samples)
    shape = (num_samples, centers.shape[1])
    samples = centers[kernel_indices % len(centers)] + _bandwidth(
        centers
    ) * rng.standard_normal(shape)
    return np.where(
        (kernel_indices == len(centers))[:, None],
        rng.random(shape),
        1 - abs(1 - samples % 2),
    )


def _kde_density(centers: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Evaluate a Gaussian kernel density estimate, reflected at the boundaries of the unit hypercube.

    A uniform component keeps the whole search space reachable.
    """
    reflected = np.stack([centers, -centers, 2 - centers])
    bandwidth = _bandwidth(centers)
    kernels = np.exp(-0.5 * ((points[:, None, None] - reflected) / bandwidth) ** 2) / (
        bandwidth * math.sqrt(math.tau)
    )
    return (kernels.sum(axis=1).prod(axis=2).sum(axis=1) + 1) / (len(centers) + 1)


def _piecewise_linear_basis(shares: np.ndarray) -> np.ndarray:
    """Return each knot's linear interpolation weight at the unit-interval coordinates in ``shares``."""
    return np.maximum(
        1 - abs(shares[:, None] - _EFFECT_KNOTS) * (len(_EFFECT_KNOTS) - 1), 0
    )
