"""Equal-width binning over a column's observed range."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import EPSILON, sql_double
from skyledger.sources.tables import local_table


def equal_width_bins(
    df: DataFrame,
    column: str,
    bins: int,
    *aggregates: Column,
    prefix: str = "bin",
    upper_edge_inside: bool = False,
) -> DataFrame:
    """Return each bin, including empty ones, with its edges, ``records`` count and the given aggregates.

    By default, a value on an interior edge goes to the upper bin, as in a histogram, and the range is
    widened to one unit if all values are equal. With ``upper_edge_inside``, it goes to the lower bin.
    The result is empty if the column has no non-null values.
    """
    non_null_df = df.filter(f"{column} IS NOT NULL")
    low, high = non_null_df.selectExpr(
        f"double(min({column}))", f"double(max({column}))"
    ).first()
    if low is not None and low == high and not upper_edge_inside:
        low, high = low - 0.5, high + 0.5
    edges = (
        [] if low is None else [low + i * (high - low) / bins for i in range(bins + 1)]
    )

    position = f"try_divide({bins} * ({column} - {sql_double(low)}), {sql_double(high)} - {sql_double(low)})"
    index = (
        f"ceil({position} - {EPSILON}) - 1"
        if upper_edge_inside
        else f"floor({position} + {EPSILON})"
    )
    stats_df = non_null_df.groupBy(
        F.expr(f"int(least({bins - 1}, greatest(0, {index}))) AS {prefix}_index")
    ).agg(F.count("*").alias("records"), *aggregates)
    schema = f"{prefix}_index int, {prefix}_from double, {prefix}_to double"
    all_bins_df = local_table(
        df.sparkSession, zip(range(bins), edges, edges[1:]), schema
    )
    return all_bins_df.join(stats_df, f"{prefix}_index", "left").fillna({"records": 0})
