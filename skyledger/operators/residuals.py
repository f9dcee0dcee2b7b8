"""White noise tests for each country's model residuals, built from window functions and aggregates."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import EPSILON
from skyledger.functions.normal import normal_cdf
from skyledger.operators.timeseries import country_date_window, with_row_position


def chi_square_tail(statistic: Column, dof: int) -> Column:
    """Return the chi-square upper-tail probability, which is a finite sum for integer degrees of freedom."""
    half_stat = statistic / 2
    powers = [k / 2 for k in range(dof % 2, dof, 2)]
    normal_tail = 2 * normal_cdf(-F.sqrt(statistic)) if dof % 2 else 0
    return (
        F.exp(-half_stat)
        * sum(half_stat**power / math.gamma(power + 1) for power in powers)
        + normal_tail
    )


def variance_ratio_p_value(ratio: Column, dof: Column) -> Column:
    """Return the two-sided F-test p-value for equal degrees of freedom, using Paulson's approximation (1942)."""
    variance = F.try_divide(F.lit(2 / 9), dof)
    root = F.cbrt(ratio)
    return 2 * normal_cdf(
        -F.abs((1 - variance) * (root - 1) / F.sqrt(variance * (1 + root * root)))
    )


def run_white_noise_tests(
    residuals: DataFrame, max_lag: int, fitted_terms: int = 0
) -> DataFrame:
    """Run three tests on each country's daily ``residual``; a small p-value rejects Gaussian white noise.

    ``ljung_box`` tests the ``autocorrelations`` up to ``max_lag`` rows apart, with the degrees of freedom
    reduced by the model's ``fitted_terms``. ``jarque_bera`` detects skewness or heavy tails.
    ``variance_ratio`` compares the last third of the series with the first. All results are null
    if the residuals are constant or have at most ``max_lag`` rows.
    """
    if max_lag <= fitted_terms:
        raise ValueError("the test needs more lags than the model has fitted terms")
    lags = range(1, max_lag + 1)
    centered = with_row_position(residuals).selectExpr(
        "*",
        "residual - avg(residual) OVER (PARTITION BY country) AS centered",
        "(series_length + 1) div 3 AS third",
    )
    lagged = centered.withColumns(
        {f"back_{k}": F.lag("centered", k).over(country_date_window()) for k in lags}
    )
    autocorrelations = ", ".join(
        f"try_divide(sum(centered * back_{k}), sum(centered * centered))" for k in lags
    )
    segment_filters = "row_position >= series_length - third", "row_position < third"
    last_rss, first_rss = (
        f"sum(IF({condition}, residual * residual, 0))" for condition in segment_filters
    )
    moments = {
        "autocorrelations": f"array({autocorrelations})",
        "skewness": "skewness(residual)",
        "excess_kurtosis": "kurtosis(residual)",
        "variance_ratio": f"try_divide({last_rss}, {first_rss})",
    }
    is_testable = f"count(*) > {max_lag} AND stddev_pop(residual) >= {EPSILON}"
    summary = lagged.groupBy("country", "third", F.col("series_length").alias("n")).agg(
        *[
            F.expr(f"IF({is_testable}, {moment}, NULL) AS {name}")
            for name, moment in moments.items()
        ]
    )
    weighted_sum = " + ".join(
        f"try_divide(pow(autocorrelations[{k - 1}], 2), n - {k})" for k in lags
    )
    test_stats = summary.selectExpr(
        "*",
        f"n * (n + 2) * ({weighted_sum}) AS ljung_box",
        "n / 6 * (pow(skewness, 2) + pow(excess_kurtosis, 2) / 4) AS jarque_bera",
    )
    p_values = {
        "ljung_box_p": chi_square_tail(F.col("ljung_box"), max_lag - fitted_terms),
        "jarque_bera_p": chi_square_tail(F.col("jarque_bera"), 2),
        "variance_ratio_p": variance_ratio_p_value(
            F.col("variance_ratio"), F.col("third")
        ),
    }
    return test_stats.withColumns(p_values).drop("third", "n")
