"""Least squares, ridge and lasso regression from cross-products that Spark aggregates in one pass.

The size of the cross-product matrix depends only on the number of features. It is a sufficient statistic
for a linear fit with any target, penalty and combination of folds, whereas Spark ML would rescan
the table for each.
"""

from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import EPSILON, sql_double
from skyledger.operators.batches import sum_over_partitions, to_matrix
from skyledger.operators.scaling import Scaler
from skyledger.sources.store import Version

_LASSO_MAX_ITERATIONS = 100_000
_LASSO_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Moments:
    """Cross-product matrix of a constant, ``width`` features and the targets, in that order.

    Weight matrices have one row for the intercept, which is never penalised, then one row per feature,
    and one column per target.
    """

    products: np.ndarray
    width: int

    @property
    def rows(self) -> int:
        return int(self.products[0, 0])

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.products + other.products, self.width)

    def ridge(self, penalty: float | np.ndarray) -> np.ndarray:
        """Minimise the sum of squared residuals plus ``penalty`` times the squared coefficients."""
        gram, cross_products = self._centered()
        regularised = gram + np.eye(self.width) * penalty
        coefs = (
            np.linalg.solve(regularised, cross_products)
            if np.all(penalty > 0)
            else np.linalg.lstsq(regularised, cross_products)[0]
        )
        return self._with_intercept(coefs)

    def lasso(self, penalty: float) -> np.ndarray:
        """Minimise half the mean squared error plus ``penalty`` times the L1 norm of the coefficients."""
        gram, cross_products = self._centered()
        coefs = np.zeros_like(cross_products)
        for _ in range(_LASSO_MAX_ITERATIONS):
            previous_coefs = coefs.copy()
            for j in np.flatnonzero(gram.diagonal() > EPSILON):
                residual_corr = (
                    cross_products[j] - gram[j] @ coefs + gram[j, j] * coefs[j]
                )
                coefs[j] = (
                    residual_corr
                    - np.clip(residual_corr, -penalty * self.rows, penalty * self.rows)
                ) / gram[j, j]
            if np.abs(coefs - previous_coefs).max() < _LASSO_TOLERANCE:
                break
        return self._with_intercept(coefs)

    def mean_squared_error(self, weights: np.ndarray) -> np.ndarray:
        """Return the mean squared error of ``weights`` on the aggregated rows, per target."""
        residual_weights = np.vstack([weights, -np.eye(weights.shape[1])])
        return ((self.products @ residual_weights) * residual_weights).sum(
            axis=0
        ) / max(self.rows, 1)

    def _means(self) -> np.ndarray:
        return self.products[0, 1:] / max(self.rows, 1)

    def _centered(self) -> list[np.ndarray]:
        centered = self.products[1:, 1:] - self.rows * np.outer(
            self._means(), self._means()
        )
        return np.hsplit(centered[: self.width], [self.width])

    def _with_intercept(self, coefs: np.ndarray) -> np.ndarray:
        feature_means, target_means = np.split(self._means(), [self.width])
        return np.vstack([target_means - feature_means @ coefs, coefs])


def aggregate_moments(
    df: DataFrame,
    build_design: Callable[[pa.RecordBatch], np.ndarray],
    num_features: int,
    num_targets: int,
    group_column: str,
    groups: Sequence[Hashable],
    preprocess: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
) -> dict[Hashable, Moments]:
    """Aggregate the moments for each value in ``groups``.

    Each task passes its batches through ``preprocess``, then ``build_design`` converts each batch to a
    matrix of features followed by targets.
    """
    num_columns = 1 + num_features + num_targets

    def compute_cross_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for batch in preprocess(batches):
            matrix = np.column_stack([np.ones(batch.num_rows), build_design(batch)])
            group_keys = batch[group_column].to_numpy(zero_copy_only=False)
            yield np.stack(
                [
                    group_rows.T @ group_rows
                    for group_rows in (matrix[group_keys == key] for key in groups)
                ]
            )

    totals = sum_over_partitions(
        df, compute_cross_products, (len(groups), num_columns, num_columns)
    )
    return {key: Moments(total, num_features) for key, total in zip(groups, totals)}


def compute_standardised_moments(
    df: DataFrame,
    scaler: Scaler,
    target: str,
    group_expr: str = "0",
    groups: Sequence[Hashable] = (0,),
) -> dict[Hashable, Moments]:
    """Compute moments of the standardised features and one target, grouped by the SQL expression ``group_expr``."""
    expressions = {
        f"_v{i}": expr for i, expr in enumerate([*scaler.expressions(), target])
    }
    scaled_df = df.selectExpr(
        f"{group_expr} AS _group",
        *[f"{expr} AS {alias}" for alias, expr in expressions.items()],
    )
    return aggregate_moments(
        scaled_df,
        lambda batch: to_matrix(batch, list(expressions)),
        len(expressions) - 1,
        1,
        "_group",
        groups,
    )


@dataclass(frozen=True)
class LinearModel:
    """Linear model with an intercept and one coefficient per standardised feature, scored as a column expression."""

    scaler: Scaler
    weights: list[float]

    @classmethod
    def from_solution(cls, scaler: Scaler, weights: np.ndarray) -> "LinearModel":
        return cls(scaler, weights[:, 0].tolist())

    def predict(self, df: DataFrame, output_column: str = "predicted") -> DataFrame:
        return df.withColumn(output_column, self.prediction())

    def prediction(self) -> Column:
        return F.expr(self.sql())

    def sql(self, feature_exprs: Mapping[str, str] | None = None) -> str:
        terms = (
            ["1", *self.scaler.expressions(feature_exprs)]
            if self.scaler.fitted_rows
            else ["1"]
        )
        return " + ".join(
            f"{sql_double(weight)} * {term}"
            for weight, term in zip(self.weights, terms)
        )

    def save(self, bundle: Version) -> None:
        bundle.write_document("scaler", vars(self.scaler))
        bundle.write_document("weights", self.weights)

    @classmethod
    def load(cls, bundle: Version) -> "LinearModel":
        return cls(Scaler(**bundle.document("scaler")), bundle.document("weights"))
