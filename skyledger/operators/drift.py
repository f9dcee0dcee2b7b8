"""Exact two-sample Kolmogorov-Smirnov statistics of many samples against one baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup_join
from skyledger.operators.quantiles import column_value_counts
from skyledger.operators.ranking import with_offsets
from skyledger.sources.scratch import materialize

_VALUE_KEY = ["column_name", "value"]


def ks_statistics(
    samples_df: DataFrame,
    sample_col: str,
    baseline_df: DataFrame,
    columns: Sequence[str],
) -> DataFrame:
    """Compute ``ks_statistic`` per sample and non-empty ``column_name``; null if the baseline column is empty.

    A sample's CDF is constant between its values, so the maximum distance occurs at or just below one of them.
    The baseline is therefore sorted once, with the sample values added at weight 0, and evaluated at those
    values. Cost scales with the number of distinct values rather than sample count times baseline size.
    """
    counts_df = materialize(column_value_counts(samples_df, columns, [sample_col]))
    combined_df = column_value_counts(baseline_df, columns).union(
        counts_df.select(*_VALUE_KEY, F.lit(0))
    )
    baseline_counts_df = combined_df.groupBy(*_VALUE_KEY).agg(
        F.sum("records").alias("records")
    )
    baseline_cdf = materialize(
        _empirical_cdf(baseline_counts_df, ["column_name"], "expected")
    )
    joined_df = lookup_join(
        _empirical_cdf(counts_df, [sample_col, "column_name"], "found"),
        baseline_cdf,
        _VALUE_KEY,
        sample_col,
        "inner",
    )
    distance = (
        "greatest(abs(found_below - expected_below), abs(found_up_to - expected_up_to))"
    )
    return joined_df.groupBy(sample_col, "column_name").agg(
        F.expr(f"max({distance}) AS ks_statistic")
    )


def _empirical_cdf(
    counts_df: DataFrame, group_cols: Sequence[str], prefix: str
) -> DataFrame:
    return with_offsets(counts_df, ["value"], group_cols, weight="records").selectExpr(
        *group_cols,
        "value",
        f"try_divide(preceding, total) AS {prefix}_below",
        f"try_divide(preceding + records, total) AS {prefix}_up_to",
    )
