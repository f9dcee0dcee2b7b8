"""Error metrics as aggregate expressions, so any ``groupBy`` can score predictions in a single pass.

Metrics ignore rows where either value is null and, unless noted, return null if no rows remain.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import EPSILON, as_column


def mae(predicted: str = "predicted", actual: str = "actual") -> Column:
    return F.expr(f"avg(abs({predicted} - {actual}))").alias("mae")


def rmse(predicted: str = "predicted", actual: str = "actual") -> Column:
    return F.expr(
        f"sqrt(avg(({predicted} - {actual}) * ({predicted} - {actual})))"
    ).alias("rmse")


def mape(predicted: str = "predicted", actual: str = "actual") -> Column:
    """Return the mean absolute percentage error over rows with a non-zero actual, or 0 if there are none."""
    relative_error = (
        f"IF(abs({actual}) > {EPSILON}, abs(({predicted} - {actual}) / {actual}), NULL)"
    )
    return F.expr(f"coalesce(100 * avg({relative_error}), 0D)").alias("mape")


def shifted_mape(predicted: str = "predicted", actual: str = "actual") -> Column:
    """Return MAPE over all rows, adding 1e-8 to the denominator. Can be very large for actuals near 0 degrees."""
    return F.expr(
        f"100 * avg(abs(try_divide({predicted} - {actual}, {actual} + 1e-8)))"
    ).alias("mape")


def r2(predicted: str = "predicted", actual: str = "actual") -> Column:
    """Return the coefficient of determination (R-squared), or 0 if the actuals are constant."""
    variance = f"var_pop(IF({predicted} IS NULL, NULL, {actual}))"
    mse = f"avg(({predicted} - {actual}) * ({predicted} - {actual}))"
    return F.expr(f"IF({variance} < {EPSILON**2}, 0D, 1 - {mse} / {variance})").alias(
        "r2"
    )


def improvement_pct(baseline_error: Column | str, new_error: Column | str) -> Column:
    """Return the percentage reduction in error, or 0 if the baseline error is zero."""
    baseline_error = as_column(baseline_error)
    return F.when(baseline_error == 0, 0.0).otherwise(
        100 * (baseline_error - as_column(new_error)) / baseline_error
    )


def inverse_error_weight(error: str) -> Column:
    """Return a model's unnormalized ensemble weight: the inverse of its error, or 0 if the error is null."""
    return F.expr(f"IF({error} IS NULL, 0D, 1 / greatest({error}, {EPSILON}))")


def forecast_summary(temperature: str, day: str) -> list[Column]:
    """Return aggregates over a forecast's days: min, max, mean, trend, and MAE for days with an ``actual``."""
    first = F.min_by(temperature, day)
    last = F.max_by(temperature, day)
    return [
        F.min(temperature).alias("min_temp"),
        F.max(temperature).alias("max_temp"),
        F.avg(temperature).alias("avg_temp"),
        F.when(last > first, "warming")
        .when(last < first, "cooling")
        .otherwise("stable")
        .alias("trend"),
        F.expr("int(count(actual))").alias("actual_days"),
        mae(temperature),
    ]
