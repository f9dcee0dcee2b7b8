"""The standard normal distribution as column expressions."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numerator and denominator coefficients of the three rational approximations in Wichura's
# algorithm AS 241 (1988), highest degree first.
_CENTRAL_COEFFS = (
    (
        2.5090809287301227e3,
        3.3430575583588128e4,
        6.7265770927008701e4,
        4.5921953931549871e4,
        1.3731693765509461e4,
        1.9715909503065514e3,
        1.3314166789178438e2,
        3.3871328727963666,
    ),
    (
        5.2264952788528546e3,
        2.8729085735721943e4,
        3.9307895800092711e4,
        2.1213794301586596e4,
        5.3941960214247511e3,
        6.8718700749205791e2,
        4.2313330701600911e1,
        1.0,
    ),
)
_TAIL_COEFFS = (
    (
        7.7454501427834141e-4,
        2.2723844989269185e-2,
        2.4178072517745061e-1,
        1.2704582524523684,
        3.6478483247632046,
        5.7694972214606914,
        4.6303378461565453,
        1.4234371107496836,
    ),
    (
        1.0507500716444168e-9,
        5.4759380849953449e-4,
        1.5198666563616457e-2,
        1.4810397642748007e-1,
        6.8976733498510000e-1,
        1.6763848301838038,
        2.0531916266377588,
        1.0,
    ),
)
_FAR_TAIL_COEFFS = (
    (
        2.0103343992922881e-7,
        2.7115555687434876e-5,
        1.2426609473880784e-3,
        2.6532189526576123e-2,
        2.9656057182850489e-1,
        1.7848265399172913,
        5.4637849111641144,
        6.6579046435011038,
    ),
    (
        2.0442631033899398e-15,
        1.4215117583164459e-7,
        1.8463183175100547e-5,
        7.8686913114561326e-4,
        1.4875361290850615e-2,
        1.3692988092273581e-1,
        5.9983220655588794e-1,
        1.0,
    ),
)

# Term count and the |z| cutoff between the power series and the continued fraction, for 13-digit accuracy.
_TERMS, _SERIES_REACH = 60, 2.5


def normal_cdf(z_score: Column) -> Column:
    """Return the standard normal CDF, preserving relative precision far into the lower tail."""

    def evaluate_cdf(z: Column) -> Column:
        indices = F.sequence(F.lit(_TERMS), F.lit(1))
        density = F.exp(-z * z / 2) / math.sqrt(math.tau)
        series = z * F.aggregate(
            indices, F.lit(1.0), lambda acc, n: 1 + acc * z * z / (2 * n + 1)
        )
        tail = density / F.aggregate(
            indices, F.abs(z), lambda acc, n: F.abs(z) + n / acc
        )
        return (
            F.when(F.abs(z) < _SERIES_REACH, 0.5 + density * series)
            .when(z < 0, tail)
            .otherwise(1 - tail)
        )

    # Wrap the input in a single-element array so it is evaluated once, not at every reference.
    return F.transform(F.array(z_score.cast("double")), evaluate_cdf)[0]


def normal_quantile(probability: str) -> Column:
    """Return the inverse standard normal CDF to about 16 digits, or null unless 0 < probability < 1."""
    offset = F.col(probability) - 0.5
    r = F.sqrt(-F.log(F.least(probability, 1 - F.col(probability))))
    tail = F.when(r <= 5, _evaluate_rational(_TAIL_COEFFS, r - 1.6)).otherwise(
        _evaluate_rational(_FAR_TAIL_COEFFS, r - 5)
    )
    center = offset * _evaluate_rational(_CENTRAL_COEFFS, 0.180625 - offset * offset)
    return F.when(F.abs(offset) <= 0.425, center).otherwise(F.signum(offset) * tail)


def evaluate_polynomial(coeffs: Sequence[float], x: Column) -> Column:
    """Evaluate a polynomial at ``x`` using Horner's method, with coefficients ordered highest degree first."""
    return reduce(lambda acc, coeff: acc * x + coeff, coeffs)


def _evaluate_rational(polynomials: Sequence[Sequence[float]], x: Column) -> Column:
    numerator, denominator = (evaluate_polynomial(coeffs, x) for coeffs in polynomials)
    return numerator / denominator
