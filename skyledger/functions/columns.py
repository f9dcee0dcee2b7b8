"""Helpers for column names and simple arithmetic."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

# Magnitudes below this are floating-point noise and are treated as zero.
EPSILON = 1e-9


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` that exist in ``df``, preserving the given order."""
    present = set(df.columns)
    return [name for name in columns if name in present]


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail fast with a ``ValueError`` listing all required columns missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def drop_null_rows(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (all columns by default).

    Avoids ``dropna``, which builds a single predicate over all columns. That predicate cannot be
    pushed down, and the optimizer duplicates it for every combination of column aliases.
    """
    return df.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in columns or df.columns)
    )


def sql_double(value: float | None) -> str:
    """Format a value as a SQL double literal without losing precision."""
    return (
        "CAST(NULL AS double)"
        if value is None
        else f"CAST('{float(value)!r}' AS double)"
    )


def double_array_sql(values: Iterable[str]) -> str:
    return f"array({', '.join(f'double({value})' for value in values)})"


def double_array(values: Iterable[str]) -> Column:
    return F.expr(double_array_sql(values))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is zero."""
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def first_non_null(value: str, order_by: str) -> Column:
    """Return the first non-null ``value`` in each group, ordered by ``order_by``."""
    return F.expr(f"min_by({value}, IF({value} IS NULL, NULL, {order_by}))")


def ordered_list(value: Column | str, order_by: str) -> Column:
    """Collect a group's values, including nulls, into an array sorted by ``order_by``. Group size must be bounded."""
    return F.sort_array(
        F.collect_list(F.struct(order_by, as_column(value).alias("_value")))
    )["_value"]


def count_nulls_per_row(columns: Iterable[str]) -> Column:
    """Count the nulls across ``columns`` in each row."""
    return F.expr(" + ".join(f"int({name} IS NULL)" for name in columns))
