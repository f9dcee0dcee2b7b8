"""Exact quantiles that, unlike Spark's ``percentile``, do not collect a group's values in one task.

Rows are first aggregated to value counts, which are tiny for sensor data, and the distinct values
are then ranked with a distributed sort. Quantiles are interpolated linearly at the zero-based
position ``p * (n - 1)``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import EPSILON, as_column, double_array_sql, sql_double
from skyledger.operators.ranking import with_offsets

IQR_MULTIPLIER = 1.5


def value_distribution(
    df: DataFrame, value: Column | str, by: Sequence[str]
) -> DataFrame:
    """Return the frequency distribution of the non-null values in each group.

    Each row has a distinct ``value``, its count (``records``), the count of smaller values
    (``preceding``), and the group's ``total`` count and ``mean``.
    """
    values = df.select(*by, as_column(value).cast("double").alias("value")).filter(
        "value IS NOT NULL"
    )
    return distribution_from_counts(
        values.groupBy(*by, "value").agg(F.count("*").alias("records")), by
    )


def column_distributions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the distribution of each column in a single scan, grouped by ``column_name``."""
    return distribution_from_counts(column_value_counts(df, columns), ["column_name"])


def column_value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``records`` for each group, ``column_name`` and non-null ``value``."""
    names_sql = ", ".join(f"'{name}'" for name in columns)
    return (
        df.selectExpr(*by, f"posexplode({double_array_sql(columns)}) AS (place, value)")
        .filter("value IS NOT NULL")
        .groupBy(*by, "place", "value")
        .count()
        .selectExpr(
            *by,
            f"array({names_sql})[place] AS column_name",
            "value",
            "count AS records",
        )
    )


def distribution_from_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build a distribution from pre-aggregated value counts in the ``records`` column."""
    offsets = with_offsets(
        counts,
        ["value"],
        by,
        weight="records",
        group_sums={"value_sum": "value * records"},
    )
    return offsets.selectExpr("* EXCEPT (value_sum)", "value_sum / total AS mean")


def quantile(p: float) -> Column:
    """Return an aggregate expression for the exact ``p``-quantile of a distribution."""
    position = f"({p!r}D * (total - 1))"
    lower = f"max(IF(preceding <= floor({position}), value, NULL))"
    upper = f"max(IF(preceding <= ceil({position}), value, NULL))"
    return F.expr(
        f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
    )


def quartiles() -> list[Column]:
    return [
        quantile(percentile / 100).alias(f"p{percentile}")
        for percentile in (25, 50, 75)
    ]


def iqr_fences() -> dict[str, Column]:
    """Return the IQR outlier bounds (Tukey's fences) computed from the ``p25`` and ``p75`` columns."""
    margin = f"{IQR_MULTIPLIER}D * (p75 - p25)"
    return {
        "lower_bound": F.expr(f"p25 - {margin}"),
        "upper_bound": F.expr(f"p75 + {margin}"),
    }


def outside_fences(column: str = "value") -> Column:
    """Flag values outside the IQR bounds. A value on a bound, within rounding error, is not flagged."""
    return F.expr(
        f"{column} < lower_bound - {EPSILON} OR {column} > upper_bound + {EPSILON}"
    )


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column, or None for a column with no non-null values."""
    if not columns:
        return {}
    medians = dict(
        column_distributions(df, columns)
        .groupBy("column_name")
        .agg(quantile(0.5))
        .collect()
    )
    return {name: medians.get(name) for name in columns}


def fill_nulls(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """Cast the given columns to double and fill their nulls; ``fillna`` would truncate for integer columns."""
    fill_exprs = {
        name: f"coalesce(double({name}), {sql_double(value)}) AS {name}"
        for name, value in values.items()
    }
    return df.selectExpr(*[fill_exprs.get(name, name) for name in df.columns])
