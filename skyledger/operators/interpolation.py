"""Missing-value interpolation for time series of any length."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.ranking import with_range_slices
from skyledger.sources.scratch import materialize
from skyledger.sources.sizing import shuffle_partitions, spread

_WHOLE_SERIES_PER_PARTITION = 4


def interpolate(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreaker: str,
    numeric_cols: Sequence[str],
    text_cols: Sequence[str],
) -> DataFrame:
    """Fill nulls in the given columns from the nearest non-null values in each series, identified by ``keys``.

    ``numeric_cols`` must be doubles and are interpolated linearly over ``time_col``. ``text_cols`` are
    forward-filled, as are numeric values whose neighbours share a timestamp. If only one neighbour
    exists, its value is used. ``keys`` and ``time_col`` must not contain nulls.

    Series long enough to cause skew are range-partitioned into slices, which exchange only their first
    and last non-null values. All other rows are shuffled only once.
    """
    micros = f"({time_col} - TIMESTAMP_NTZ '1970-01-01') div INTERVAL '0.000001' SECOND"
    timed_df = df.withColumn("_time", F.expr(micros))
    skewed_keys_df = F.broadcast(_find_skewed_series(df, keys))
    sliced_df = with_range_slices(
        timed_df.join(skewed_keys_df, list(keys), "left_semi"),
        [*keys, "_time", tiebreaker],
    )
    combined_df = (
        timed_df.join(skewed_keys_df, list(keys), "left_anti")
        .withColumn("_slice", F.lit(0))
        .unionByName(sliced_df)
    )
    partition_cols = [*keys, "_slice"]
    columns = [*numeric_cols, *text_cols]
    window = (
        f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY _time, {tiebreaker})"
    )
    window_functions = {"before": "lag", "after": "lead"}
    neighbour_exprs = [
        f"{function}({_known(name)}) IGNORE NULLS {window} AS _{direction}_{name}"
        for name in columns
        for direction, function in window_functions.items()
    ]
    neighbour_cols = [
        f"_{direction}_{name}" for name in columns for direction in window_functions
    ]
    fallbacks = {
        name: F.coalesce(name, f"_before_{name}.value", f"_after_{name}.value")
        for name in columns
    }
    fill_exprs = fallbacks | {
        name: F.coalesce(name, _interpolate_linear(name), fallbacks[name])
        for name in numeric_cols
    }
    # Sort first; otherwise the window would sort wider rows, with two extra structs per column.
    return (
        spread(combined_df, *partition_cols)
        .sortWithinPartitions(*partition_cols, "_time", tiebreaker)
        .selectExpr("*", *neighbour_exprs)
        .join(
            _get_slice_boundary_values(sliced_df, keys, tiebreaker, columns),
            partition_cols,
            "left",
        )
        .withColumns(
            {name: F.coalesce(name, f"_beyond{name}") for name in neighbour_cols}
        )
        .withColumns(fill_exprs)
        .select(*df.columns)
    )


def _find_skewed_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys of series larger than a fixed fraction of a shuffle partition, which bounds their number."""
    counts_df = materialize(df.groupBy(*keys).agg(F.count("*").alias("_rows")))
    threshold = (counts_df.agg(F.sum("_rows")).first()[0] or 0) / (
        _WHOLE_SERIES_PER_PARTITION * shuffle_partitions(df)
    )
    return counts_df.filter(F.col("_rows") > threshold).select(*keys)


def _known(name: str) -> str:
    return f"IF({name} IS NULL, NULL, struct(_time AS time, {name} AS value))"


def _interpolate_linear(name: str) -> Column:
    before = F.col(f"_before_{name}")
    after = F.col(f"_after_{name}")
    fraction = F.try_divide(
        F.col("_time") - before["time"], after["time"] - before["time"]
    )
    return before["value"] + (after["value"] - before["value"]) * fraction


def _get_slice_boundary_values(
    df: DataFrame, keys: Sequence[str], tiebreaker: str, columns: Sequence[str]
) -> DataFrame:
    """For each slice of a multi-slice series, return the nearest non-null values in earlier and later slices."""
    # At most one series crosses each slice boundary, so there are fewer multi-slice series than slices.
    multi_slice_df = materialize(
        df.groupBy(*keys)
        .agg(F.expr("min(_slice) < max(_slice) AS _spans"))
        .filter("_spans")
    )
    aggregates = [
        F.expr(
            f"{agg}_by({_known(name)}, IF({name} IS NULL, NULL, struct(_time, {tiebreaker}))) AS _{agg}_{name}"
        )
        for name in columns
        for agg in ("min", "max")
    ]
    bounds_df = (
        df.join(F.broadcast(multi_slice_df), list(keys), "left_semi")
        .groupBy(*keys, "_slice")
        .agg(*aggregates)
    )
    window = f"IGNORE NULLS OVER (PARTITION BY {', '.join(keys)} ORDER BY _slice)"
    lag_exprs = [
        f"lag(_max_{name}) {window} AS _beyond_before_{name}" for name in columns
    ]
    lead_exprs = [
        f"lead(_min_{name}) {window} AS _beyond_after_{name}" for name in columns
    ]
    return materialize(bounds_df.selectExpr(*keys, "_slice", *lag_exprs, *lead_exprs))
