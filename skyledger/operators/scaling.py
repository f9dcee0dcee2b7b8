"""Standardisation by mean and population standard deviation (Spark ML uses the sample standard deviation)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import EPSILON, double_array_sql, sql_double

_DAMPING_KNEE = 1.5


def damp(z_scores: np.ndarray) -> np.ndarray:
    """Apply an arcsinh transform: near the identity within one standard deviation, logarithmic beyond it.

    This limits the influence of sensor spikes on a linear model while remaining strictly monotonic.
    """
    return _DAMPING_KNEE * np.arcsinh(z_scores / _DAMPING_KNEE)


def damp_sql(z_score_sql: str) -> str:
    return f"{_DAMPING_KNEE}D * asinh(({z_score_sql}) / {_DAMPING_KNEE}D)"


@dataclass(frozen=True)
class Scaler:
    """A standard scaler with a center and scale per feature.

    Constant features have scale 1. Centers and scales are None when fitted on empty input.
    """

    features: list[str]
    center: list[float | None]
    scale: list[float | None]
    fitted_rows: int

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], repeats: str = "1"
    ) -> "Scaler":
        """Fit on rows that must not contain nulls. ``repeats`` is SQL for a small integer frequency weight."""
        long_df = df.selectExpr(
            f"{repeats} AS repeats",
            f"posexplode({double_array_sql(features)}) AS (place, value)",
        )
        partial_stats = (
            long_df.filter("repeats > 0")
            .groupBy("place", "repeats")
            .agg(F.sum("repeats"), F.avg("value"), F.var_pop("value"))
            .collect()
        )
        if not partial_stats:
            return cls(
                list(features), [None] * len(features), [None] * len(features), 0
            )
        counts, means, variances = np.array(sorted(partial_stats))[:, 2:].T.reshape(
            3, len(features), -1
        )
        center = np.average(means, axis=1, weights=counts)
        stddev = np.sqrt(
            np.average(
                variances + (means - center[:, None]) ** 2, axis=1, weights=counts
            )
        )
        scale = np.where(stddev < EPSILON, 1.0, stddev)
        return cls(
            list(features), center.tolist(), scale.tolist(), int(counts[0].sum())
        )

    def expressions(self, feature_exprs: Mapping[str, str] | None = None) -> list[str]:
        """Return SQL expressions for the standardised features, in order.

        Each feature is read from its column unless ``feature_exprs`` supplies a SQL expression for it.
        """
        values = [(feature_exprs or {}).get(name, name) for name in self.features]
        return [
            f"(({value} - {sql_double(center)}) / {sql_double(scale)})"
            for value, center, scale in zip(values, self.center, self.scale)
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with their standardised values."""
        scaled_exprs = dict(zip(self.features, self.expressions()))
        return df.selectExpr(
            *[f"{scaled_exprs.get(name, name)} AS {name}" for name in df.columns]
        )

    def apply(self, values: np.ndarray) -> np.ndarray:
        """Standardise an array whose last axis holds the features."""
        return (
            (values - np.array(self.center)) / np.array(self.scale)
            if self.fitted_rows
            else values
        )

    def rows(self) -> list[tuple[str, int, float | None, float | None]]:
        """Return a (name, one-based position, center, scale) tuple for each feature."""
        return list(
            zip(
                self.features, range(1, len(self.features) + 1), self.center, self.scale
            )
        )
