"""KPSS level stationarity test for daily series (Kwiatkowski, Phillips, Schmidt and Shin, 1992)."""

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import EPSILON, ordered_list
from skyledger.operators.timeseries import DAY_KEY, country_date_window

# Number of Smirnov integrals, quadrature nodes per integral, and the minimum statistic for which
# they give the tail probability to five decimal places.
_INTEGRALS, _NODES, _LEAST_STATISTIC = 8, 12, 0.01


def difference_series(daily: DataFrame, column: str, max_order: int) -> DataFrame:
    """Difference each country's series row to row, at every order from 0 to ``max_order``.

    ``differences`` holds the order and ``value`` the result. Each order shortens the series by one row.
    """
    lagged = [
        F.lag(column, lag).over(country_date_window()) for lag in range(max_order + 1)
    ]
    values = [
        sum((-1) ** k * math.comb(d, k) * lagged[k] for k in range(d + 1))
        for d in range(max_order + 1)
    ]
    differenced = daily.select(*DAY_KEY, F.array(*values).alias("values"))
    return differenced.selectExpr(
        *DAY_KEY, "posexplode(values) AS (differences, value)"
    ).filter("value IS NOT NULL")


def run_kpss_tests(series: DataFrame) -> DataFrame:
    """Run the KPSS test per ``country`` and ``differences``; a small p-value rejects level stationarity.

    The long-run variance uses Bartlett weights, with the number of lags set by Schwert's rule. The
    statistic and p-value are null if the series is constant or contains non-finite values.
    """
    partition_clause = "PARTITION BY country, differences"
    centered = series.selectExpr(
        "*", f"value - avg(value) OVER ({partition_clause}) AS centered"
    )
    partial_sums = centered.selectExpr(
        "*", f"sum(centered) OVER ({partition_clause} ORDER BY obs_date) AS partial_sum"
    )
    summary = partial_sums.groupBy("country", "differences").agg(
        F.expr("count(*) AS sample_size"),
        F.expr(
            "int(least(ceil(12 * pow(count(*) / 100, 0.25)), count(*) - 1)) AS kpss_lags"
        ),
        F.expr(f"nanvl(stddev_pop(value), 0D) >= {EPSILON} AS varies"),
        ordered_list("partial_sum", "obs_date").alias("sums"),
    )

    def sum_squares(array_sql: str) -> str:
        return f"aggregate({array_sql}, 0D, (total, value) -> total + value * value)"

    # Bartlett-weighted autocovariances reduce to a sum of squared moving sums, which avoids a loop over the lags.
    lagged_sums = "concat(array_repeat(0D, kpss_lags + 1), sums)"
    moving_sums = (
        f"zip_with(sums, {lagged_sums}, (now, before) -> coalesce(now, 0) - before)"
    )
    statistic = f"IF(varies, (kpss_lags + 1) * {sum_squares('sums')} / (sample_size * {sum_squares(moving_sums)}), NULL)"
    test_stats = summary.withColumn("kpss_statistic", F.expr(statistic)).drop(
        "varies", "sums"
    )
    return test_stats.withColumn("kpss_p_value", kpss_p_value(F.col("kpss_statistic")))


def kpss_p_value(statistic: Column) -> Column:
    """Return the asymptotic KPSS p-value under level stationarity, or null for a null statistic.

    This is the upper tail of the Cramer-von Mises distribution. Smirnov (1937) expresses it as an alternating
    sum of integrals, which the midpoint rule with a cosine substitution reduces to a sum of exponentials.
    """
    weights, rates = [], []
    for integral, node in product(range(_INTEGRALS), range(_NODES)):
        angle = math.pi * (node + 0.5) / _NODES
        u = math.pi * (2 * integral + 1.5 - math.cos(angle) / 2)
        weights.append(
            (-1) ** integral
            * math.pi
            / _NODES
            * math.sin(angle)
            / math.sqrt(-u * math.sin(u))
        )
        rates.append(u * u / 2)

    def compute_tail_probability(value: Column) -> Column:
        terms = F.zip_with(
            F.lit(weights),
            F.lit(rates),
            lambda weight, rate: weight * F.exp(-rate * value),
        )
        return F.when(value < _LEAST_STATISTIC, 1.0).otherwise(
            F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)
        )

    # Wrap the statistic in an array so it is evaluated once, however often it is referenced.
    return F.transform(F.array(statistic), compute_tail_probability)[0]
