"""Per-country ARIMA order selection: the differencing order and the number of AR and MA terms."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.functions.columns import EPSILON, ordered_list
from skyledger.functions.unit_root import unit_root_p_value
from skyledger.models.kalman import (
    Lanes,
    fit_orders,
    kalman_filter,
    log_densities,
    with_noise_variance,
)
from skyledger.models.series import (
    dickey_fuller,
    pack_series,
    fit_per_series,
    unpack_series,
)
from skyledger.operators.stationarity import difference_series, run_kpss_tests
from skyledger.operators.timeseries import DAY_KEY
from skyledger.plans.series.daily import load_daily
from skyledger.plans.series.single import build_eligible_features
from skyledger.plans.training.diagnostics import SIGNIFICANCE_LEVEL
from skyledger.sources.schemas import TEMPERATURE
from skyledger.sources.scratch import materialize
from skyledger.sources.workspace import Workspace

# Complexity penalty for each criterion. AICc is AIC with a small-sample correction.
INFORMATION_CRITERIA = {
    "aic": "2 * terms",
    "aicc": "2 * terms * train_size / (train_size - terms - 1)",
    "bic": "terms * ln(train_size)",
}
MIN_TRAIN_DAYS = 8
# Use large batches: each of the nine fits iterates until its slowest country converges,
# and a vectorised iteration costs little more for many countries than for one.
COUNTRY_BATCH_SIZE = 1_024

_FITS_SCHEMA = (
    "country string, ar_order int, ma_order int, train_size bigint, params array<double>, "
    "log_likelihood double, forecast array<double>"
)


def run_differencing_tests(
    daily_df: DataFrame, max_differences: int, level: float
) -> DataFrame:
    """Run ADF and KPSS tests for each country and differencing order up to ``max_differences``.

    The null hypothesis is a unit root for ADF and level stationarity for KPSS. ``verdict`` is 'stationary' if only
    ADF rejects, 'unit_root' if only KPSS rejects, 'conflicting' if both do, 'inconclusive' if neither does,
    and null for a degenerate series. ``is_chosen`` marks the lowest order with a 'stationary' verdict.
    """

    def run_adf_tests(series: np.ndarray) -> Iterator[dict]:
        for differences in range(min(max_differences + 1, len(series))):
            adf_result = np.isfinite(series).all() and dickey_fuller(
                np.diff(series[:, 0], differences)
            )
            yield {
                "differences": differences,
                **dict(zip(["adf_lags", "adf_statistic"], adf_result or [])),
            }

    adf_results = fit_per_series(
        daily_df,
        [TEMPERATURE],
        run_adf_tests,
        "differences int, adf_lags int, adf_statistic double",
    )
    test_results = run_kpss_tests(
        difference_series(daily_df, TEMPERATURE, max_differences)
    ).join(adf_results, ["country", "differences"])
    verdict_sql = f"""CASE WHEN adf_p_value IS NULL OR kpss_p_value IS NULL THEN NULL
                       WHEN adf_p_value < {level} THEN IF(kpss_p_value < {level}, 'conflicting', 'stationary')
                       ELSE IF(kpss_p_value < {level}, 'unit_root', 'inconclusive') END AS verdict"""
    min_stationary_order_sql = (
        "min(IF(verdict = 'stationary', differences, NULL)) OVER (PARTITION BY country)"
    )
    verdicts = test_results.withColumn(
        "adf_p_value", unit_root_p_value("adf_statistic")
    ).selectExpr("*", verdict_sql)
    return verdicts.selectExpr(
        "*", f"differences <=> {min_stationary_order_sql} AS is_chosen"
    )


def fit_all_arma_orders(daily_df: DataFrame) -> DataFrame:
    """Fit all ARMA orders up to (2,2) by exact likelihood on each country's training days and forecast the rest.

    Countries are skipped if their training series is shorter than ``MIN_TRAIN_DAYS``, constant or not all finite.
    """
    schema = StructType.fromDDL(_FITS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def has_valid_training_data(country_and_series: tuple[str, np.ndarray]) -> bool:
        _, series = country_and_series
        return (
            len(train_values := series[series[:, 2] == 1, 1]) >= MIN_TRAIN_DAYS
            and EPSILON <= np.ptp(train_values) < np.inf
        )

    def fit_chunk(
        countries: tuple[str, ...], series_batch: tuple[np.ndarray, ...]
    ) -> Iterator[dict]:
        train_lanes = Lanes.of([series[series[:, 2] == 1] for series in series_batch])
        full_lanes = Lanes.of(series_batch)
        train_sizes = train_lanes.observed.sum(axis=0)
        for orders, models in fit_orders(train_lanes).items():
            params, (means, _) = with_noise_variance(
                train_lanes, models
            ), kalman_filter(full_lanes, models)
            forecasts = (
                mean[np.flatnonzero(series[:, 2] != 1)]
                for mean, series in zip(means.T, series_batch)
            )
            for country, *fit_result in zip(
                countries,
                train_sizes,
                params.T,
                log_densities(train_lanes, params).sum(axis=0),
                forecasts,
            ):
                yield dict(zip(schema.names, [country, *orders, *fit_result]))

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        country_series = (
            pair
            for batch in batches
            for pair in zip(batch["country"].to_pylist(), unpack_series(batch))
        )
        for chunk in batched(
            filter(has_valid_training_data, country_series), COUNTRY_BATCH_SIZE
        ):
            yield pa.RecordBatch.from_pylist(
                list(fit_chunk(*zip(*chunk))), arrow_schema
            )

    return pack_series(
        daily_df, ["unix_date(obs_date)", TEMPERATURE, "split = 'train'"]
    ).mapInArrow(fit_partition, schema)


def rank_and_weight_orders(fits: DataFrame, criterion: str) -> DataFrame:
    """Add all ``INFORMATION_CRITERIA``, plus a per-country ``order_rank`` and model ``weight`` based on ``criterion``.

    Ties are broken by fewest terms, then fewest MA terms. Weights sum to 1 within each country.
    """
    if criterion not in INFORMATION_CRITERIA:
        raise ValueError(
            f"the criterion must be one of {', '.join(INFORMATION_CRITERIA)}"
        )
    criteria_sql = [
        f"{penalty} - 2 * log_likelihood AS {name}"
        for name, penalty in INFORMATION_CRITERIA.items()
    ]
    return (
        fits.selectExpr("*", "ar_order + ma_order + 2 AS terms")
        .selectExpr("*", *criteria_sql)
        .selectExpr(
            "*",
            f"exp((min({criterion}) OVER (PARTITION BY country) - {criterion}) / 2) AS evidence",
        )
        .selectExpr(
            *fits.columns,
            *INFORMATION_CRITERIA,
            "evidence / sum(evidence) OVER (PARTITION BY country) AS weight",
            f"row_number() OVER (PARTITION BY country ORDER BY {criterion}, terms, ma_order) AS order_rank",
        )
    )


def with_test_errors(weighted_fits: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Replace ``forecast`` with its ``test_mae``, and add ``averaged_mae`` for each country's weighted forecast."""
    test_df = daily_df.where("split = 'test'")
    actuals = test_df.groupBy("country").agg(
        ordered_list(TEMPERATURE, "obs_date").alias("actuals")
    )
    weighted_forecasts_sql = "collect_list(transform(forecast, value -> weight * value)) OVER (PARTITION BY country) AS shares"
    averaged_forecast_sql = "aggregate(shares, array_repeat(0D, size(forecast)), (sum, own) -> zip_with(sum, own, (a, b) -> a + b))"

    def build_mae_sql(forecast_sql: str) -> str:
        abs_errors_sql = (
            f"zip_with({forecast_sql}, actuals, (value, actual) -> abs(value - actual))"
        )
        return f"aggregate({abs_errors_sql}, 0D, (sum, error) -> sum + error) / array_size(actuals)"

    joined_df = weighted_fits.selectExpr("*", weighted_forecasts_sql).join(
        actuals, "country", "left"
    )
    metrics_sql = (
        f"{build_mae_sql('forecast')} AS test_mae",
        f"{build_mae_sql(averaged_forecast_sql)} AS averaged_mae",
    )
    return joined_df.selectExpr(*weighted_fits.drop("forecast").columns, *metrics_sql)


def _load_eligible_temperatures(workspace: Workspace) -> DataFrame:
    return materialize(
        build_eligible_features(load_daily(workspace)).select(
            *DAY_KEY, TEMPERATURE, "split"
        )
    )


def differencing_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    max_differences: int = 2,
    level: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Find the lowest differencing order at which each country's training series is stationary under ADF and KPSS."""
    return run_differencing_tests(
        _load_eligible_temperatures(Workspace(spark, data_dir)).where(
            "split = 'train'"
        ),
        max_differences,
        level,
    )


def arma_order_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    criterion: str = "aicc",
) -> DataFrame:
    """Fit and save all nine ARMA orders up to (2,2) for every country, and rank them by an information criterion.

    The test split is not used for ranking; its errors measure the benefit of model selection or averaging.
    ``params`` is in the order mu, ar1, ar2, ma1, ma2, sigma2, with zeros for terms the model does not include.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    daily_df = _load_eligible_temperatures(workspace)
    ranked_fits = with_test_errors(
        rank_and_weight_orders(fit_all_arma_orders(daily_df), criterion), daily_df
    )
    return workspace.save("arma_orders", ranked_fits, criterion=criterion)
