"""Distributed ranking and cumulative offsets for tables and groups of any size."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.sources.scratch import materialize
from skyledger.sources.sizing import task_count

Order = Sequence[Column | str]

_SKETCH_ACCURACY = 200


def with_range_slices(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition by ``order`` into task-sized partitions and add the partition ID as ``_slice``.

    The range boundaries come from a random sample, so the result is materialized to keep them
    consistent across reads.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id())
    )


def with_offsets(
    df: DataFrame,
    order: Order,
    by: Sequence[str] = (),
    weight: str | None = None,
    group_sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add ``preceding``, the cumulative weight of the group's earlier rows, and ``total``, the group's weight.

    A window over a whole group would sort it in one task. Instead, the rows are range-partitioned,
    each partition is summed by its own task, and only the partition totals are combined. ``order``
    must be unique within a group. Each row has weight 1 unless ``weight`` names a column.
    ``group_sums`` maps extra output columns to SQL expressions to sum over the group.
    """
    weight_sql = weight or "1"
    sums = {"total": weight_sql, **(group_sums or {})}
    running_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partitioned = with_range_slices(df, [*by, *order]).withColumn(
        "_group", _group_key(by)
    )
    partition_offsets = (
        partitioned.groupBy("_group", "_slice")
        .agg(*[F.expr(f"sum({expr}) AS _{name}") for name, expr in sums.items()])
        .selectExpr(
            "_group",
            "_slice",
            "sum(_total) OVER (PARTITION BY _group ORDER BY _slice) - _total AS _start",
            *[f"sum(_{name}) OVER (PARTITION BY _group) AS {name}" for name in sums],
        )
    )
    return (
        partitioned.repartitionById(task_count(partitioned), "_slice")
        .withColumn(
            "_earlier",
            F.expr(f"sum({weight_sql})").over(running_window) - F.expr(weight_sql),
        )
        .join(partition_offsets, ["_group", "_slice"])
        .selectExpr(*df.columns, "_start + _earlier AS preceding", *sums)
    )


def with_row_number(
    df: DataFrame, order: Order, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a distributed ``row_number`` as ``output_col``, a bigint starting at 1 within each group.

    Each task sorts and numbers its own partition, then an offset is added per partition and group.
    Without groups there is at most one offset per shuffle partition, and the rows are shuffled only once.
    """
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    id_columns = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    indexed = materialize(sorted_df.withColumns(id_columns)).withColumn(
        "_group", _group_key(by)
    )
    stats = indexed.groupBy("_group", "_slice").agg(
        F.count("*").alias("_rows"), F.max("_place").alias("_last")
    )
    offsets = stats.selectExpr(
        "*", "sum(_rows) OVER (PARTITION BY _group ORDER BY _slice) - _last AS _shift"
    )
    joined = indexed.join(
        offsets if by else F.broadcast(offsets), ["_group", "_slice"], "left"
    )
    return joined.selectExpr(*df.columns, f"_place + _shift AS {output_col}")


def _group_key(by: Sequence[str]) -> Column:
    """Build a null-safe join key for the group. It is never a literal, which would be optimized out of a join."""
    return F.struct(*by) if by else F.isnull("_slice")


def build_label_index(df: DataFrame, label: str, code: str) -> DataFrame:
    """Map each distinct ``label`` to a zero-based integer ``code``, in code-point order."""
    return with_row_number(df.select(label).distinct(), [label], code).selectExpr(
        label, f"int({code} - 1) AS {code}"
    )


def top_ranked(df: DataFrame, order: Order, k: int, output_col: str) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order)))
    )


def flag_highest(
    df: DataFrame, score: str, key: str, fraction: float, output_col: str
) -> DataFrame:
    """Flag exactly the ``ceil(fraction * n)`` highest scores, breaking ties by ascending ``key``.

    An approximate percentile with a guaranteed rank error gives a lower bound on the flagged scores.
    Only rows at or above it are sorted to find the cutoff, and ``df`` itself is not shuffled.
    """
    lower_quantile = max(0.0, 1 - 2 * fraction - 4 / _SKETCH_ACCURACY)
    row_count, lower_bound = df.agg(
        F.count("*"), F.percentile_approx(score, lower_quantile, _SKETCH_ACCURACY)
    ).first()
    flagged_count = math.ceil(row_count * Fraction(str(fraction)))
    if not flagged_count:
        return df.withColumn(output_col, F.lit(False))
    candidates = with_offsets(
        df.select(score, key).filter(F.col(score) >= lower_bound), [F.desc(score), key]
    )
    (cutoff_row,) = candidates.filter(f"preceding = {flagged_count - 1}").collect()
    is_included_tie = (F.col(score) == cutoff_row[score]) & (
        F.col(key) <= cutoff_row[key]
    )
    return df.withColumn(
        output_col, (F.col(score) > cutoff_row[score]) | is_included_tie
    )


def mean_rank(column: str) -> Column:
    """Return the one-based descending rank, averaging ties. Uses an unpartitioned window: small tables only."""
    window = Window.orderBy(F.desc_nulls_last(column))
    return F.when(
        F.col(column).isNotNull(),
        (F.rank().over(window) + F.count(column).over(window)) / 2,
    )
