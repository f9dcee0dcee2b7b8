"""Dickey-Fuller p-values and critical values for a regression with a constant and no trend."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.normal import normal_cdf, evaluate_polynomial

# MacKinnon (1994) polynomials mapping the test statistic to a z-score, highest degree first: lower-tail
# coefficients, the tail cutoff, and coefficients above it. Outside _STATISTIC_RANGE, the p-value is 0 or 1.
_LOWER_TAIL = (0.038269, 1.4412, 2.1659)
_TAIL_END = -1.61
_BODY = (-0.010368, -0.12745, 0.93202, 1.7339)
_STATISTIC_RANGE = (-18.83, 2.74)

# MacKinnon (2010) critical value polynomials in 1 / sample size, keyed by significance level in percent.
_CRITICAL_VALUE_COEFFS = {
    1: (-79.433, -16.786, -6.5393, -3.43035),
    5: (-40.04, -4.234, -2.8903, -2.86154),
    10: (-2.809, -1.5384, -2.56677),
}


def unit_root_p_value(statistic: str) -> Column:
    """Return the p-value under the null hypothesis of a unit root, or null if the statistic is null."""
    value = F.col(statistic)
    z_score = F.when(
        value <= _TAIL_END, evaluate_polynomial(_LOWER_TAIL, value)
    ).otherwise(evaluate_polynomial(_BODY, value))
    return (
        F.when(value < _STATISTIC_RANGE[0], 0.0)
        .when(value > _STATISTIC_RANGE[1], 1.0)
        .otherwise(normal_cdf(z_score))
    )


def critical_values(sample_size: str) -> dict[str, Column]:
    """Return ``critical_1``, ``critical_5`` and ``critical_10``, below which a unit root is rejected at each level."""
    return {
        f"critical_{level}": evaluate_polynomial(coeffs, 1 / F.col(sample_size))
        for level, coeffs in _CRITICAL_VALUE_COEFFS.items()
    }
