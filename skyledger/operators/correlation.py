"""Correlation and linear regression for many column pairs in a single scan."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.batches import to_matrix

_MOMENTS = "n bigint, mean_x double, mean_y double, xx double, yy double, xy double"
_EXTREMES = "min_x double, max_x double, min_y double, max_y double"


def pairwise_statistics(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute ``pair_count``, ``correlation`` and the fit ``y = intercept + slope * x`` for each ``(x, y)`` pair.

    Each pair uses only the rows where both columns are non-null. The correlation is null if either
    column is constant over those rows; the slope and intercept are null if ``x`` is constant.
    """
    stack_args = ", ".join(
        f"{index}, double({x}), double({y})" for index, (x, y) in enumerate(pairs)
    )
    moments_df = (
        df.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (place, x, y)")
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("place")
        .agg(
            F.expr("count(*) AS n"),
            *[F.expr(f"avg({v}) AS mean_{v}") for v in "xy"],
            *[F.expr(f"min({v}) < max({v}) AS varies_{v}") for v in "xy"],
            *[
                F.expr(f"regr_s{moment}(y, x) AS {moment}")
                for moment in ("xx", "yy", "xy")
            ],
        )
    )
    name_cols = {
        v: F.lit(list(side))[F.col("place")] for v, side in zip("xy", zip(*pairs))
    }
    return _correlations_from_moments(moments_df.withColumns(name_cols), pairs)


def matrix_statistics(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute ``pairwise_statistics`` efficiently for the hundreds of pairs in a correlation matrix.

    Each task computes the moments of all pairs with a few matrix products, and Spark merges the partial results.
    """
    columns = sorted({name for pair in pairs for name in pair})
    partials_df = df.select(*columns).mapInArrow(
        lambda batches: _partition_moments(batches, columns, pairs),
        f"x string, y string, {_MOMENTS}, {_EXTREMES}",
    )
    mean_deltas = [
        f"mean_{v} - sum(n * mean_{v}) OVER (PARTITION BY x, y) / sum(n) OVER (PARTITION BY x, y) AS drift_{v}"
        for v in "xy"
    ]
    moments_df = (
        partials_df.selectExpr("*", *mean_deltas)
        .groupBy("x", "y")
        .agg(
            F.expr("sum(n) AS n"),
            *[F.expr(f"sum(n * mean_{v}) / sum(n) AS mean_{v}") for v in "xy"],
            *[F.expr(f"min(min_{v}) < max(max_{v}) AS varies_{v}") for v in "xy"],
            *[
                F.expr(f"sum({u}{v} + n * drift_{u} * drift_{v}) AS {u}{v}")
                for u, v in ("xx", "yy", "xy")
            ],
        )
    )
    return _correlations_from_moments(moments_df, pairs)


def _correlations_from_moments(
    moments_df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    pairs_df = moments_df.sparkSession.createDataFrame(
        pa.table(list(zip(*pairs)), names=["x", "y"])
    )
    return pairs_df.join(moments_df, ["x", "y"], "left").selectExpr(
        "x",
        "y",
        "coalesce(n, 0) AS pair_count",
        "IF(varies_x AND varies_y, greatest(-1, least(1, try_divide(xy, sqrt(xx * yy)))), NULL) AS correlation",
        "IF(varies_x, try_divide(IF(varies_y, xy, 0), xx), NULL) AS slope",
        "mean_y - slope * mean_x AS intercept",
    )


def _partition_moments(
    batches: Iterator[pa.RecordBatch],
    columns: list[str],
    pairs: Sequence[tuple[str, str]],
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's moments. Matrix entry [i, j] covers column i where column j is also non-null."""
    num_cols = len(columns)
    counts, sums, sum_squares, cross_products = np.zeros((4, num_cols, num_cols))
    minima, maxima = np.full((2, num_cols, num_cols), np.nan)
    shift = np.full(num_cols, np.nan)
    for batch in batches:
        values = to_matrix(batch, columns)
        present = ~np.isnan(values)
        # Shift each column by its first batch mean to avoid precision loss with large values.
        needs_shift = np.isnan(shift) & present.any(axis=0)
        shift[needs_shift] = np.nanmean(values[:, needs_shift], axis=0)
        shifted = np.where(present, values - shift, 0.0)
        mask = present.astype(float)
        counts += mask.T @ mask
        sums += shifted.T @ mask
        sum_squares += (shifted * shifted).T @ mask
        cross_products += shifted.T @ shifted
        minima = np.fmin(minima, _pairwise_extreme(np.fmin, values, present))
        maxima = np.fmax(maxima, _pairwise_extreme(np.fmax, values, present))

    i, j = (np.array([columns.index(name) for name in side]) for side in zip(*pairs))
    has_data = counts[i, j] > 0
    i, j = i[has_data], j[has_data]
    n = counts[i, j]
    sum_x = sums[i, j]
    sum_y = sums[j, i]
    yield pa.record_batch(
        {
            "x": pa.array(columns).take(i),
            "y": pa.array(columns).take(j),
            "n": n.astype(np.int64),
            "mean_x": shift[i] + sum_x / n,
            "mean_y": shift[j] + sum_y / n,
            "xx": sum_squares[i, j] - sum_x * sum_x / n,
            "yy": sum_squares[j, i] - sum_y * sum_y / n,
            "xy": cross_products[i, j] - sum_x * sum_y / n,
            "min_x": minima[i, j],
            "max_x": maxima[i, j],
            "min_y": minima[j, i],
            "max_y": maxima[j, i],
        }
    )


def _pairwise_extreme(
    ufunc: np.ufunc, values: np.ndarray, present: np.ndarray
) -> np.ndarray:
    is_complete = present.all(axis=1)
    complete_extrema = ufunc.reduce(values[is_complete], axis=0, initial=np.nan)
    incomplete_rows = values[~is_complete]
    pair_extrema = [
        ufunc.reduce(incomplete_rows[mask], axis=0, initial=np.nan)
        for mask in present[~is_complete].T
    ]
    return ufunc(complete_extrema[:, None], np.column_stack(pair_extrema))
