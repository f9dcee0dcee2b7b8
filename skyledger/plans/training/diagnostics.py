"""Per-country time series diagnostics: exact-likelihood ARMA fits, changepoint detection and unit root tests."""

from collections.abc import Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.functions.columns import EPSILON, ordered_list
from skyledger.functions.normal import normal_cdf
from skyledger.functions.unit_root import critical_values, unit_root_p_value
from skyledger.models.changepoints import Line, find_segment_bounds, segment_penalty
from skyledger.models.kalman import (
    PARAMETERS,
    Lanes,
    fit_exact_armas,
    compute_standardised_residuals,
)
from skyledger.models.series import pack_series, fit_per_series, unpack_series
from skyledger.operators.residuals import run_white_noise_tests
from skyledger.plans.series.daily import load_daily
from skyledger.plans.series.single import build_eligible_features
from skyledger.plans.training.per_country import run_unit_root_tests
from skyledger.sources.schemas import TEMPERATURE
from skyledger.sources.scratch import materialize
from skyledger.sources.workspace import Workspace

MIN_SEGMENT_LENGTH = 14
MIN_DAYS_FOR_SEGMENTATION = 30
SIGNIFICANCE_LEVEL = 0.05
COVERAGE = 0.95
COUNTRIES_PER_BATCH = 128

_ARMA_SCHEMA = (
    "country string, train_size bigint, test_size bigint, params array<double>, std_errors array<double>, "
    "log_likelihood double, aic double, forecast array<double>, lower array<double>, upper array<double>"
)


def fit_country_armas(daily_df: DataFrame, coverage: float) -> DataFrame:
    """Fit ARMA(2,2) on each country's training split and forecast each test day with a prediction interval.

    Time steps are calendar days, so a gap reduces the influence of earlier observations. Countries whose
    training temperatures are constant or contain non-finite values are returned with null results.
    """
    schema = StructType.fromDDL(_ARMA_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        country_series = (
            pair
            for batch in batches
            for pair in zip(batch["country"].to_pylist(), unpack_series(batch))
        )
        for chunk in batched(country_series, COUNTRIES_PER_BATCH):
            records, valid_series = {}, {}
            for country, series in chunk:
                train_values = series[series[:, 2] == 1, 1]
                records[country] = {
                    "country": country,
                    "train_size": len(train_values),
                    "test_size": len(series) - len(train_values),
                }
                if len(train_values) and EPSILON <= np.ptp(train_values) < np.inf:
                    valid_series[country] = series
            for country, fit_result in zip(
                valid_series,
                (
                    fit_exact_armas(list(valid_series.values()), coverage)
                    if valid_series
                    else []
                ),
            ):
                records[country] |= fit_result
            yield pa.RecordBatch.from_pylist(list(records.values()), arrow_schema)

    return pack_series(
        daily_df, ["unix_date(obs_date)", TEMPERATURE, "split = 'train'"]
    ).mapInArrow(fit_partition, schema)


def coefficient_table(fits: DataFrame) -> DataFrame:
    """Return the ``estimate``, ``std_error`` and two-sided z-test against zero for each country and ``term``."""
    terms = F.inline(
        F.arrays_zip(F.lit(PARAMETERS), "params", F.coalesce("std_errors", F.array()))
    )
    coefficients = fits.select("country", terms.alias("term", "estimate", "std_error"))
    z_scores = coefficients.withColumn("z", F.try_divide("estimate", "std_error"))
    return z_scores.withColumn("p_value", 2 * normal_cdf(-F.abs("z")))


def arma_residuals(daily_df: DataFrame, fits: DataFrame) -> DataFrame:
    """Return the standardised one-step-ahead ``residual`` per training day for countries with a fitted model."""

    def compute_residuals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), COUNTRIES_PER_BATCH):
                series_batch = unpack_series(
                    chunk := batch.slice(start, COUNTRIES_PER_BATCH)
                )
                residuals = compute_standardised_residuals(
                    lanes := Lanes.of(series_batch),
                    np.transpose(chunk["params"].to_pylist()),
                )
                countries = chunk["country"].take(lanes.observed.T.nonzero()[0])
                dates = pa.array(
                    np.concatenate(series_batch)[:, 0].astype(np.int32), pa.date32()
                )
                yield pa.record_batch(
                    {
                        "country": countries,
                        "obs_date": dates,
                        "residual": residuals.T[lanes.observed.T],
                    }
                )

    train_series = pack_series(
        daily_df.where("split = 'train'"), ["unix_date(obs_date)", TEMPERATURE, "1"]
    )
    series_with_params = train_series.join(
        fits.where("params IS NOT NULL").select("country", "params"), "country"
    )
    return series_with_params.mapInArrow(
        compute_residuals, "country string, obs_date date, residual double"
    )


def compute_interval_coverage(daily_df: DataFrame, fits: DataFrame) -> DataFrame:
    """Return the percentage of test temperatures within their prediction intervals for each fit."""
    test_df = daily_df.where("split = 'test'")
    actuals = test_df.groupBy("country").agg(
        ordered_list(TEMPERATURE, "obs_date").alias("actuals")
    )
    covered_count_sql = "size(filter(actuals, (actual, day) -> lower[day] <= actual AND actual <= upper[day]))"
    covered_pct_sql = f"IF(params IS NULL, NULL, try_divide(100 * {covered_count_sql}, test_size)) AS covered_pct"
    return fits.join(actuals, "country", "left").selectExpr(
        "country", "train_size", "test_size", covered_pct_sql
    )


def fit_trend_segments(
    daily_df: DataFrame, min_segment_length: int = MIN_SEGMENT_LENGTH
) -> DataFrame:
    """Fit a piecewise linear temperature trend per country, with segments of at least ``min_segment_length`` days.

    Countries with fewer than ``MIN_DAYS_FOR_SEGMENTATION`` temperatures, or any infinite value, are skipped.
    """
    if min_segment_length < 2:
        raise ValueError("a line needs at least two days")

    def segment_series(series: np.ndarray) -> Iterator[dict]:
        days, values = series.T
        if (
            len(days) < max(MIN_DAYS_FOR_SEGMENTATION, min_segment_length)
            or not np.isfinite(values).all()
        ):
            return
        penalty = segment_penalty(days, values)
        for segment_id, (start, stop) in enumerate(
            pairwise(find_segment_bounds(days, values, penalty, min_segment_length)), 1
        ):
            line = Line.through(days[start:stop], values[start:stop])
            span = {
                "start_date": int(days[start]),
                "end_date": int(days[stop - 1]),
                "day_count": stop - start,
            }
            yield {
                "segment": segment_id,
                **span,
                "slope": line.slope,
                "start_level": line.start_level,
                "penalty": penalty,
            }

    span_schema = "segment int, start_date date, end_date date, day_count bigint"
    non_null_df = daily_df.where(f"{TEMPERATURE} IS NOT NULL")
    schema = f"{span_schema}, slope double, start_level double, penalty double"
    return fit_per_series(
        non_null_df, ["unix_date(obs_date)", TEMPERATURE], segment_series, schema
    )


def with_significance(
    test_results: DataFrame, level: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Compute the sample size, p-value, critical values and stationarity flag from ``run_unit_root_tests`` output."""
    statistics_df = test_results.selectExpr(
        "country", "train_size - 1 - used_lag AS sample_size", "statistic"
    )
    significance_df = statistics_df.withColumns(
        {"p_value": unit_root_p_value("statistic"), **critical_values("sample_size")}
    )
    return significance_df.withColumn("is_stationary", F.col("p_value") < level)


def arma_likelihood_intervals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    coverage: float = COVERAGE,
) -> DataFrame:
    """Fit and save an exact-likelihood ARMA(2,2) model per country, with standard errors and prediction intervals.

    ``params`` and ``std_errors`` are in the order mu, ar1, ar2, ma1, ma2, sigma2.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    fits = workspace.save(
        "exact_arma_models",
        fit_country_armas(build_eligible_features(load_daily(workspace)), coverage),
        coverage=coverage,
    )
    workspace.save("exact_arma_coefficients", coefficient_table(fits))
    return fits


def arma_residual_checks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    lags: int = 10,
    coverage: float = COVERAGE,
) -> DataFrame:
    """Run white noise tests on each country's ARMA residuals and measure prediction interval coverage.

    Saved fits are reused if they are up to date. Countries without a fit are returned with null results.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    daily_df = materialize(
        build_eligible_features(load_daily(workspace)).select(
            "country", "obs_date", TEMPERATURE, "split"
        )
    )
    fits = workspace.saved("exact_arma_models", coverage=coverage) or materialize(
        fit_country_armas(daily_df, coverage)
    )
    test_results = run_white_noise_tests(
        arma_residuals(daily_df, fits), lags, fitted_terms=4
    )
    return workspace.save(
        "arma_residual_checks",
        compute_interval_coverage(daily_df, fits).join(test_results, "country", "left"),
    )


def temperature_changepoints(
    spark: SparkSession, data_dir: str, *, min_segment_length: int = MIN_SEGMENT_LENGTH
) -> DataFrame:
    """Detect changepoints in each country's temperature trend and estimate the slope of each segment."""
    return fit_trend_segments(
        load_daily(Workspace(spark, data_dir)), min_segment_length
    )


def unit_root_significance(
    spark: SparkSession, data_dir: str, *, level: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Test each country's temperatures for stationarity by p-value, and report critical values for its sample size."""
    return with_significance(
        run_unit_root_tests(
            build_eligible_features(load_daily(Workspace(spark, data_dir)))
        ),
        level,
    )
