"""Daily time series models, fitted per country in parallel.

A series has at most one row per day, so it fits in a single task regardless of the number of raw readings.
Fitted coefficients are stored as table rows and applied with column expressions.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.functions.columns import EPSILON, double_array, ordered_list
from skyledger.operators.batches import to_matrix
from skyledger.operators.scaling import damp
from skyledger.sources.sizing import spread

# The five percent critical value of the Dickey-Fuller statistic in a regression with a constant.
ADF_CRITICAL_VALUE = -2.86

# Period in days and number of harmonics for each seasonal component of the additive model.
SEASONALITIES = {"weekly": (7.0, 3), "yearly": (365.25, 10)}
TREND_CHANGEPOINTS = 6

_ARMA_MAX_ITERATIONS = 40
_ROOT_MARGIN = 1e-3


def fit_per_series(
    df: DataFrame,
    columns: Sequence[str],
    fit: Callable[[np.ndarray], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``fit`` to each country's date-ordered ``days x columns`` matrix and return the resulting records."""
    output_schema = StructType.fromDDL(f"country string, {schema}")
    arrow_schema = to_arrow_schema(output_schema)
    aliases = [f"_v{i}" for i in range(len(columns))]

    def fit_country(series: pa.Table) -> pa.Table:
        records = fit(to_matrix(series.sort_by("obs_date"), aliases))
        country = series["country"][0].as_py()
        return pa.Table.from_pylist(
            [{"country": country, **record} for record in records], arrow_schema
        )

    series_df = df.selectExpr(
        "country",
        "obs_date",
        *[f"{column} AS {alias}" for column, alias in zip(columns, aliases)],
    )
    return (
        spread(series_df, "country")
        .groupBy("country")
        .applyInArrow(fit_country, output_schema)
    )


def pack_series(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Collect ``columns`` into one date-ordered ``days`` array per country, for batched or multi-pass processing."""
    series_df = df.select("country", "obs_date", double_array(columns).alias("day"))
    return (
        spread(series_df, "country")
        .groupBy("country")
        .agg(ordered_list("day", "obs_date").alias("days"))
    )


def unpack_series(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Convert each row from ``pack_series`` to a date-ordered ``days x columns`` matrix."""
    return [
        days.values.flatten().to_numpy(zero_copy_only=False).reshape(len(days), -1)
        for days in batch["days"]
    ]


@dataclass(frozen=True)
class RidgeSettings:
    """The L2 ``penalty`` on standardised coefficients and the ``half_life`` of sample weight decay, in rows."""

    penalty: float = 1.0
    half_life: float | None = None


class RidgeFits(NamedTuple):
    """Fitted ridge regressions, one per setting.

    Each row of ``weights`` holds an intercept and one coefficient per standardised, damped feature.
    """

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return predictions as a ``settings x rows`` matrix."""
        return (
            self.weights[:, :1]
            + self.weights[:, 1:] @ damp((features - self.center) / self.scale).T
        )


def fit_ridge(
    features: np.ndarray, target: np.ndarray, settings: Sequence[RidgeSettings]
) -> RidgeFits:
    """Fit one ridge regression per setting, returning NaN weights if the fit fails."""
    center = features.mean(axis=0)
    scale = features.std(axis=0)
    scale[scale < EPSILON] = 1.0
    design = np.column_stack(
        [np.ones(len(target)), damp((features - center) / scale), target]
    )
    age = np.arange(len(target))[::-1]
    cross_products = {}
    for half_life in {setting.half_life for setting in settings}:
        cross_products[half_life] = (
            design.T * 0.5 ** (age / (half_life or np.inf))
        ) @ design
    systems = np.stack([cross_products[setting.half_life][:-1] for setting in settings])
    penalties = np.multiply.outer(
        [setting.penalty for setting in settings], np.diag([0.0, *np.ones(len(scale))])
    )
    try:
        return RidgeFits(
            center,
            scale,
            np.linalg.solve(systems[:, :, :-1] + penalties, systems[:, :, -1:])[
                :, :, 0
            ],
        )
    except np.linalg.LinAlgError:
        return RidgeFits(center, scale, np.full(systems.shape[:2], np.nan))


def dickey_fuller(series: np.ndarray) -> tuple[int, float] | None:
    """Return the AIC-selected lag and augmented Dickey-Fuller statistic, or None if a fit is singular or perfect."""
    diffs = np.diff(series)

    def compute_r_factor(lags: int) -> np.ndarray | None:
        """Return R from the QR decomposition of the constant, level, lagged differences and current difference."""
        lagged = [diffs[lags - lag : len(diffs) - lag] for lag in range(1, lags + 1)]
        design = np.column_stack(
            [np.ones(len(diffs) - lags), series[lags:-1], *lagged, diffs[lags:]]
        )
        r_factor = np.linalg.qr(design, mode="r")
        return (
            r_factor
            if (
                np.abs(r_factor.diagonal()) > 1e-10 * np.linalg.norm(design, axis=0)
            ).all()
            else None
        )

    max_lags = min(math.ceil(12 * (len(series) / 100) ** 0.25), len(series) // 2 - 2)
    if max_lags < 0 or (full_r := compute_r_factor(max_lags)) is None:
        return None
    # The regressions are nested, so one decomposition gives the residual sum of squares for all of them.
    rss = np.cumsum(full_r[::-1, -1] ** 2)[::-1][2:]
    num_rows = len(diffs) - max_lags
    lags = int(
        np.argmin(num_rows * np.log(rss / num_rows) + 2 * np.arange(max_lags + 1))
    )
    if (best_r := compute_r_factor(lags)) is None:
        return None
    level_row = np.linalg.inv(best_r[:-1, :-1])[1]
    residual_std = abs(best_r[-1, -1]) / math.sqrt(len(diffs) - 2 * lags - 2)
    return lags, float(
        level_row @ best_r[:-1, -1] / (residual_std * np.linalg.norm(level_row))
    )


def fit_arma(series: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit ARMA(2,2) by conditional least squares.

    Returns ``mu, ar1, ar2, ma1, ma2`` and the residuals from the third day onward.
    Damped Gauss-Newton steps start from the best AR(2) model and are accepted only if they reduce
    the residual sum of squares and keep the model stationary and invertible.
    """
    regressors = np.stack([np.ones(len(series) - 2), series[1:-1], series[:-2]])
    intercept, *ar = np.linalg.lstsq(regressors.T, series[2:])[0]
    mean = intercept / (1 - sum(ar)) if _is_stable(*ar) else series.mean()
    while not _is_stable(*ar):
        ar = [0.98 * ar[0], 0.98**2 * ar[1]]
    model = np.array([mean, *ar, 0.0, 0.0])
    damping = 1e-3
    residuals, jacobian = _arma_residuals(series, model)
    for _ in range(_ARMA_MAX_ITERATIONS):
        hessian = jacobian @ jacobian.T
        hessian += np.diag(damping * hessian.diagonal() + EPSILON)
        candidate = model + np.linalg.solve(hessian, jacobian @ residuals)
        improvement = -1.0
        if _is_stable(*candidate[1:3]) and _is_stable(*-candidate[3:]):
            evaluation = _arma_residuals(series, candidate)
            improvement = residuals @ residuals - evaluation[0] @ evaluation[0]
        if improvement < 0:
            damping *= 8
            continue
        model, (residuals, jacobian), damping = candidate, evaluation, damping / 4
        if improvement <= 1e-6 * (residuals @ residuals):
            break
    return model, residuals


def forecast_arma(
    series: np.ndarray, model: np.ndarray, residuals: np.ndarray, horizon: int
) -> list[float]:
    """Forecast the next ``horizon`` days, assuming all future residuals are zero."""
    mean, ar1, ar2, ma1, ma2 = model.tolist()
    values = (series[-2:] - mean).tolist()
    shocks = residuals[-2:].tolist()
    for _ in range(horizon):
        values.append(
            ar1 * values[-1] + ar2 * values[-2] + ma1 * shocks[-1] + ma2 * shocks[-2]
        )
        shocks.append(0.0)
    return [mean + value for value in values[2:]]


def _is_stable(lag1_coef: float, lag2_coef: float) -> bool:
    return not max(abs(lag1_coef) + lag2_coef, -lag2_coef) >= 1 - _ROOT_MARGIN


def _arma_residuals(
    series: np.ndarray, model: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the residuals and their negative Jacobian with respect to the parameters."""
    mean, ar1, ar2, ma1, ma2 = model.tolist()
    x, n = series - mean, len(series) - 2
    impulse_response = [0.0, 1.0]
    for _ in range(n - 1):
        impulse_response.append(
            -ma1 * impulse_response[-1] - ma2 * impulse_response[-2]
        )
    fft_size = 2 ** (2 * n).bit_length()
    spectrum = np.fft.rfft(impulse_response[1:], fft_size)

    def apply_inverse_ma_filter(values: np.ndarray) -> np.ndarray:
        return np.fft.irfft(np.fft.rfft(values, fft_size) * spectrum, fft_size)[..., :n]

    residuals = apply_inverse_ma_filter(x[2:] - ar1 * x[1:-1] - ar2 * x[:-2])
    shocks = np.concatenate([[0.0, 0.0], residuals])
    terms = np.stack(
        [np.full(n, 1 - ar1 - ar2), x[1:-1], x[:-2], shocks[1:-1], shocks[:-2]]
    )
    return residuals, apply_inverse_ma_filter(terms)


def fit_additive(
    days: np.ndarray, values: np.ndarray
) -> dict[str, float | list[float]]:
    """Fit a piecewise linear trend plus weekly and yearly harmonics by penalised least squares on day numbers.

    A year or two of data is not enough to separate trend from seasonality, so the trend and the higher
    harmonics are penalised most.
    """
    knots = np.linspace(
        days[0], days[0] + 0.8 * (days[-1] - days[0]), TREND_CHANGEPOINTS
    )
    terms = {
        "level": np.ones((len(days), 1)),
        "bends": np.maximum(days[:, None] - knots, 0) / 365.25,
    }
    seasonal_terms, seasonal_penalties = build_fourier_terms(days)
    terms, penalties = terms | seasonal_terms, [
        0.0,
        *[len(days) / 2] * TREND_CHANGEPOINTS,
        *seasonal_penalties,
    ]
    design = np.hstack(list(terms.values()))
    solution = np.linalg.solve(
        design.T @ design + np.diag(penalties), design.T @ values
    )
    coefs = dict(
        zip(
            terms,
            np.split(solution, np.cumsum([basis.shape[1] for basis in terms.values()])),
        )
    )
    return {
        "level": float(coefs.pop("level")[0]),
        "knots": knots.tolist(),
        **{k: v.tolist() for k, v in coefs.items()},
    }


def build_fourier_terms(days: np.ndarray) -> tuple[dict[str, np.ndarray], list[float]]:
    """Return Fourier terms for each of the ``SEASONALITIES`` at the given day numbers, and a penalty per column."""
    terms, penalties = {}, []
    for name, (period, harmonics) in SEASONALITIES.items():
        angles = np.outer(days, math.tau * np.arange(1, harmonics + 1) / period)
        terms[name] = np.hstack([np.sin(angles), np.cos(angles)])
        penalties += 2 * [
            0.3 * harmonic**4 * 365.25 / period for harmonic in range(1, harmonics + 1)
        ]
    return terms, penalties


def additive_components(
    day_expr: str, num_knots: int = TREND_CHANGEPOINTS
) -> dict[str, Column]:
    """Build ``trend``, ``weekly`` and ``yearly`` expressions for a day number from the ``fit_additive`` columns."""
    trend_terms = [
        f"bends[{i}] * greatest({day_expr} - knots[{i}], 0) / 365.25D"
        for i in range(num_knots)
    ]
    components = {"trend": ["level", *trend_terms]}
    for name, (period, harmonics) in SEASONALITIES.items():
        angles = [
            f"{day_expr} * {math.tau * harmonic / period}D"
            for harmonic in range(1, harmonics + 1)
        ]
        fourier_terms = [
            f"{func}({angle})" for func in ("sin", "cos") for angle in angles
        ]
        components[name] = [
            f"{name}[{i}] * {term}" for i, term in enumerate(fourier_terms)
        ]
    return {name: F.expr(" + ".join(terms)) for name, terms in components.items()}
