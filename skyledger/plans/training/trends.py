"""Per-country temperature forecasts from seasonality and a sparse changepoint trend, with widening prediction intervals."""

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import metrics
from skyledger.models.series import SEASONALITIES, additive_components, fit_per_series
from skyledger.models.trends import DAYS_PER_YEAR, KNOTS, fit_sparse_trend
from skyledger.operators.quantiles import quantile, value_distribution
from skyledger.operators.timeseries import DAY_KEY, with_row_position
from skyledger.plans.series.daily import load_daily
from skyledger.plans.series.single import build_eligible_features
from skyledger.sources.schemas import TEMPERATURE
from skyledger.sources.scratch import materialize
from skyledger.sources.workspace import Workspace

FLEXIBILITY = 0.05
COVERAGE = 0.8
# The test split is a quarter the size of the train split, and calibration must cover the same horizon.
CALIBRATION_FRACTION = 0.25


def fit_trends(train_df: DataFrame, flexibility: float = FLEXIBILITY) -> DataFrame:
    """Fit a trend model per country, skipping countries with a single row or a non-finite temperature."""
    if flexibility <= 0:
        raise ValueError("flexibility must be positive")

    def fit(series: np.ndarray) -> Iterator[dict]:
        if len(series) > 1 and np.isfinite(series).all():
            yield {
                **fit_sparse_trend(*series.T, flexibility),
                "last_day": series[-1, 0],
            }

    array_fields = ", ".join(
        f"{field} array<double>" for field in ["knots", "bends", *SEASONALITIES]
    )
    schema = f"level double, {array_fields}, penalty double, noise_variance double, last_day double"
    return fit_per_series(train_df, ["unix_date(obs_date)", TEMPERATURE], fit, schema)


def extract_trend_changepoints(models_df: DataFrame) -> DataFrame:
    """Return each changepoint date with its ``slope_change`` and resulting ``slope`` in degrees per day."""
    changepoints_df = models_df.selectExpr(
        "country", "inline(arrays_zip(knots, bends)) AS (day, bend)"
    ).filter("bend != 0")
    slope_change_sql = f"bend / {DAYS_PER_YEAR}D AS slope_change"
    slope_changes_df = changepoints_df.selectExpr(
        "country", "date_from_unix_date(int(day)) AS obs_date", slope_change_sql
    )
    return slope_changes_df.selectExpr(
        "*", "sum(slope_change) OVER (PARTITION BY country ORDER BY obs_date) AS slope"
    )


def apply_trends(
    rows: DataFrame,
    models_df: DataFrame,
    coverage: float = COVERAGE,
    widening: float = 1.0,
) -> DataFrame:
    """Add the components, their sum ``predicted``, and ``lower`` and ``upper``; null for countries without a model.

    The prediction interval covers observation noise and, after the training period, future changepoints. These are
    assumed to be as frequent as the knots and to have the same mean magnitude as the fitted ones, so their variance
    grows cubically with the horizon. After the training period, the interval is also scaled by ``widening``.
    """
    components = additive_components("unix_date(obs_date)", KNOTS)
    mean_abs_change_sql = f"aggregate(bends, 0D, (sum, bend) -> sum + abs(bend)) / {KNOTS * DAYS_PER_YEAR}D"
    models_with_drift_df = models_df.selectExpr(
        "*",
        f"2 * pow({mean_abs_change_sql}, 2) * {KNOTS} / (last_day - knots[0]) AS drift",
    )
    variance = F.expr(
        "noise_variance + drift * pow(greatest(unix_date(obs_date) - last_day, 0), 3) / 3"
    )
    scale = F.when(F.unix_date("obs_date") > F.col("last_day"), widening).otherwise(1)
    predicted = F.expr(" + ".join(components))
    margin = NormalDist().inv_cdf((1 + coverage) / 2) * scale * F.sqrt(variance)
    forecast_cols = {
        "predicted": predicted,
        "lower": predicted - margin,
        "upper": predicted + margin,
    }
    decomposed_df = rows.join(models_with_drift_df, "country", "left").withColumns(
        components
    )
    return decomposed_df.withColumns(forecast_cols).select(
        *rows.columns, *components, *forecast_cols
    )


def calibrate_interval_scale(
    train_df: DataFrame, flexibility: float = FLEXIBILITY, coverage: float = COVERAGE
) -> float:
    """Return the interval scale factor that achieves ``coverage`` in a backtest, or 1 if there is too little data.

    The model variance ignores uncertainty in the seasonality and final slope, which cannot be estimated reliably
    from one or two years of data. To compensate, the end of each country's train split is held out and forecast
    from the earlier rows, and the errors are pooled across countries.
    """
    indexed_df = with_row_position(train_df)
    is_fit_row = F.col("row_position") < (1 - CALIBRATION_FRACTION) * F.col(
        "series_length"
    )
    backtest_df = apply_trends(
        indexed_df.filter(~is_fit_row),
        fit_trends(indexed_df.filter(is_fit_row), flexibility),
        coverage,
    )
    scaled_errors_df = materialize(
        backtest_df.selectExpr(
            f"abs({TEMPERATURE} - predicted) / (upper - predicted) AS margins"
        )
    )
    return (
        value_distribution(scaled_errors_df, "margins", [])
        .agg(quantile(coverage))
        .first()[0]
        or 1.0
    )


def sparse_trend_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    flexibility: float = FLEXIBILITY,
    coverage: float = COVERAGE,
) -> DataFrame:
    """Fit seasonality and a sparse trend on each country's train split, and predict all rows with intervals.

    Saves the models, their changepoints, and each country's test errors and interval coverage.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    series_df = materialize(
        build_eligible_features(load_daily(workspace)).select(
            *DAY_KEY, "split", TEMPERATURE
        )
    )
    train_df = series_df.filter("split = 'train'")
    interval_params = {
        "coverage": coverage,
        "widening": calibrate_interval_scale(train_df, flexibility, coverage),
    }
    models_df = workspace.save(
        "sparse_trend_models",
        fit_trends(train_df, flexibility),
        flexibility=flexibility,
        **interval_params,
    )
    workspace.save("sparse_trend_bends", extract_trend_changepoints(models_df))
    forecasts_df = apply_trends(
        series_df.withColumnRenamed(TEMPERATURE, "actual"), models_df, **interval_params
    )
    covered_pct = F.expr(
        "100 * avg(int(actual BETWEEN lower AND upper)) AS covered_pct"
    )
    scores_df = (
        forecasts_df.filter("split = 'test'")
        .groupBy("country")
        .agg(metrics.mae(), metrics.rmse(), covered_pct)
    )
    workspace.save("sparse_trend_scores", scores_df)
    return forecasts_df
