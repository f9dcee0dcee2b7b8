"""Range validation rules for columns."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import existing_columns


@dataclass(frozen=True)
class Range:
    """An inclusive range from ``lower`` to ``upper``, unbounded above if ``upper`` is None."""

    lower: float
    upper: float | None = None

    def sql(self, column: str) -> str:
        lower_check = f"{column} >= {self.lower}"
        return (
            lower_check
            if self.upper is None
            else f"{lower_check} AND {column} <= {self.upper}"
        )


def all_in_range(ranges: Mapping[str, Range]) -> Column:
    """Return a predicate that is true if every column is in range, and false or null otherwise."""
    return F.expr(
        " AND ".join(bounds.sql(column) for column, bounds in ranges.items()) or "true"
    )


def filter_in_range(df: DataFrame, ranges: Mapping[str, Range]) -> DataFrame:
    """Keep rows that pass all range checks. Nulls fail; checks on columns missing from ``df`` are skipped."""
    return df.filter(
        all_in_range(
            {column: ranges[column] for column in existing_columns(df, ranges)}
        )
    )


def range_violations(
    ranges: Mapping[str, Range], required: bool = False, prefix: str = ""
) -> dict[str, Column]:
    """Return an out-of-range flag for each column. Nulls are violations only if ``required`` is set."""
    return {
        name: F.expr(f"coalesce(NOT ({bounds.sql(prefix + name)}), {required})")
        for name, bounds in ranges.items()
    }


def violations(violation_flags: Mapping[str, Column]) -> Column:
    """Return an array of the violated rule names in the given order, empty if all rules pass."""
    return F.array_compact(
        F.array(
            *[
                F.when(is_violated, name)
                for name, is_violated in violation_flags.items()
            ]
        )
    )
