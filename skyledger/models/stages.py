"""Spark ML pipeline stages that compute exact results where the built-in stages do not.

Spark's ``Imputer`` uses approximate medians, ``StandardScaler`` uses the sample standard deviation, and the
``LinearRegression`` penalty depends on the row count and the label's standard deviation. These stages update
named columns in place. Fitted state is stored in params, so ``PipelineModel`` can save and load it, and each
fitted stage is a simple projection that also works on streaming DataFrames.
"""

from typing import Any

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCol,
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.calendar import cyclical_encoding
from skyledger.functions.columns import EPSILON, drop_null_rows
from skyledger.models.linear import aggregate_moments
from skyledger.operators.batches import to_matrix
from skyledger.operators.quantiles import column_medians, fill_nulls


def _float_list_param(name: str, description: str) -> Param:
    return Param(Params._dummy(), name, description, TypeConverters.toListFloat)


class _BaseStage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that accept params as keyword arguments and persist only those params."""

    def __init__(self, **params: Any):
        super().__init__()
        self._set(**params)


class CyclicalMonthEncoder(_BaseStage, Transformer, HasInputCol):
    """Adds ``month_sin`` and ``month_cos`` from a timestamp column. Both are null for null input."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            cyclical_encoding("month", f"month({self.getInputCol()})", 12)
        )


class MedianImputer(_BaseStage, Estimator, HasInputCols):
    """Computes exact column medians, averaging the middle two for even counts and using 0 for empty columns."""

    def _fit(self, dataset: DataFrame) -> "MedianImputerModel":
        medians = column_medians(
            _nan_as_null(dataset, self.getInputCols()), self.getInputCols()
        )
        return MedianImputerModel(
            inputCols=list(medians),
            medians=[median or 0.0 for median in medians.values()],
        )


class MedianImputerModel(_BaseStage, Model, HasInputCols):
    """Casts the input columns to double and replaces nulls and NaNs with the fitted medians."""

    medians = _float_list_param(
        "medians", "the value that stands in for a missing one, per input column"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = self.getInputCols()
        return fill_nulls(
            _nan_as_null(dataset, columns),
            dict(zip(columns, self.getOrDefault(self.medians))),
        )


def _nan_as_null(dataset: DataFrame, columns: list[str]) -> DataFrame:
    return dataset.withColumns(
        {name: F.expr(f"nanvl(double({name}), NULL)") for name in columns}
    )


class PopulationScaler(_BaseStage, Estimator, HasInputCols):
    """Computes each column's mean and population standard deviation. Empty columns are treated as constant."""

    def _fit(self, dataset: DataFrame) -> "PopulationScalerModel":
        columns = self.getInputCols()
        stats = dataset.agg(
            F.array(*map(F.avg, columns)), F.array(*map(F.stddev_pop, columns))
        ).first()
        means, stddevs = ([value or 0.0 for value in values] for values in stats)
        return PopulationScalerModel(inputCols=columns, means=means, deviations=stddevs)


class PopulationScalerModel(_BaseStage, Model, HasInputCols):
    """Standardises the input columns. Columns that were constant during fitting always map to 0."""

    means = _float_list_param("means", "the center of each input column")
    deviations = _float_list_param(
        "deviations", "the population deviation of each input column"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        stats = zip(
            self.getInputCols(),
            self.getOrDefault(self.means),
            self.getOrDefault(self.deviations),
        )
        return dataset.withColumns(
            {
                name: (F.col(name) - mean) / scale if scale >= EPSILON else F.lit(0.0)
                for name, mean, scale in stats
            }
        )


class RidgeRegression(
    _BaseStage, Estimator, HasInputCols, HasLabelCol, HasPredictionCol
):
    """Minimises the sum of squared residuals plus ``penalty`` times the squared coefficients, in one pass.

    The intercept is not regularised. Rows containing nulls are dropped; if no rows remain, the model predicts 0.
    """

    penalty = Param(
        Params._dummy(),
        "penalty",
        "the weight of the squared coefficients",
        TypeConverters.toFloat,
    )

    def __init__(self, **params: Any):
        super().__init__(**params)
        self._setDefault(penalty=1.0)

    def _fit(self, dataset: DataFrame) -> "RidgeRegressionModel":
        features = self.getInputCols()
        columns = [*features, self.getLabelCol()]
        df = drop_null_rows(dataset.select(*columns)).withColumn("_group", F.lit(0))
        moments = aggregate_moments(
            df, lambda batch: to_matrix(batch, columns), len(features), 1, "_group", [0]
        )[0]
        weights = moments.ridge(self.getOrDefault(self.penalty))[:, 0].tolist()
        return RidgeRegressionModel(
            inputCols=features, weights=weights, predictionCol=self.getPredictionCol()
        )


class RidgeRegressionModel(_BaseStage, Model, HasInputCols, HasPredictionCol):
    """Adds the prediction column, which is null if any input is null."""

    weights = _float_list_param(
        "weights", "the intercept, then a coefficient per input column"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        intercept, *coefficients = self.getOrDefault(self.weights)
        terms = (
            coefficient * F.col(name)
            for coefficient, name in zip(coefficients, self.getInputCols())
        )
        return dataset.withColumn(self.getPredictionCol(), sum(terms, F.lit(intercept)))
