"""Deterministic sampling and train/test splits, independent of row order and partitioning."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from skyledger.operators.ranking import with_offsets

SEED = 42

# Percentage of rows in each split.
TRAIN_TEST = {"train": 80, "test": 20}
TRAIN_VALIDATION_TEST = {"train": 70, "validation": 15, "test": 15}

# With this margin, the probability that the pre-filter leaves too few rows for a sample is below 1e-300.
_OVERSAMPLE_ROWS = 1_000


def seeded_hash(key: Sequence[str], seed: int = SEED) -> Column:
    """Return a pseudo-random bigint that depends only on the row's key and the seed."""
    return F.xxhash64(F.lit(seed), *key)


def sample_rows(
    df: DataFrame, key: Sequence[str], size: int, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or return all rows if there are fewer.

    The rows with the lowest hashes are selected. Hashes far above the expected cutoff are filtered out
    first, so the work in the final merge task is independent of the size of ``df``.
    """
    row_hash = seeded_hash(key, seed)
    candidate_count = 2 * size + _OVERSAMPLE_ROWS
    max_hash = candidate_count * 2**64 // max(df.count(), candidate_count) - 2**63 - 1
    return df.filter(row_hash <= max_hash).orderBy(row_hash, *key).limit(size)


def random_split(
    key: Sequence[str], percents: Mapping[str, int], seed: int = SEED
) -> Column:
    """Assign a split name by hashing the key, with probabilities given by ``percents``."""
    return _split_at(
        F.pmod(seeded_hash(key, seed), F.lit(100)),
        percents,
        list(accumulate(percents.values())),
    )


def positional_split(position: str, total: str, percents: Mapping[str, int]) -> Column:
    """Assign a split by zero-based ``position``. Sizes are rounded down and the last split gets the remainder."""
    sizes = [F.expr(f"({total} * {percent}L) div 100") for percent in percents.values()]
    return _split_at(F.expr(position), percents, list(accumulate(sizes)))


def ordered_split(
    df: DataFrame, key: Sequence[str], percents: Mapping[str, int]
) -> DataFrame:
    """Add ``split`` based on each row's position when sorted by ``key``, which must be unique."""
    return _label_by_position(
        df, key, positional_split("preceding", "total", percents), "split"
    )


def get_cutoff_dates(df: DataFrame, date_col: str, percents: Sequence[int]) -> list:
    """Return the first date after each given percentage of the distinct dates; each is None if there are no dates."""
    dates = (
        df.select(date_col)
        .distinct()
        .agg(F.sort_array(F.collect_list(date_col)).alias("dates"))
    )
    return list(
        dates.selectExpr(
            *[f"get(dates, int(size(dates) * {pct}L div 100))" for pct in percents]
        ).first()
    )


def date_split(df: DataFrame, date_col: str, train_percent: int = 80) -> DataFrame:
    """Add ``split``: 'train' for the earliest ``train_percent`` of the distinct dates, otherwise 'test'."""
    (cutoff_date,) = get_cutoff_dates(df, date_col, [train_percent])
    return df.withColumn(
        "split", F.when(F.col(date_col) < F.lit(cutoff_date), "train").otherwise("test")
    )


def assign_contiguous_folds(
    df: DataFrame, key: Sequence[str], num_folds: int
) -> DataFrame:
    """Add a one-based ``fold`` of equal-sized contiguous ``key`` ranges; the first folds absorb the remainder."""
    size = f"(total div {num_folds})"
    extra = f"(total % {num_folds})"
    fold = f"IF(preceding < {extra} * ({size} + 1), preceding div ({size} + 1), (preceding - {extra}) div {size})"
    return _label_by_position(df, key, F.expr(f"int({fold} + 1)"), "fold")


def _label_by_position(
    df: DataFrame, key: Sequence[str], label: Column, name: str
) -> DataFrame:
    """Label rows by sort position. Only the keys are sorted to find label boundaries; ``df`` is not shuffled."""
    labelled = with_offsets(df.select(*key), key).withColumn(name, label)
    bounds = labelled.groupBy(name).agg(
        F.max(F.struct(*key)).alias("last"), F.max("preceding").alias("position")
    )

    def is_within_bound(max_key: Row) -> Column:
        literals = [
            F.lit(max_key[column]).cast(df.schema[column].dataType).alias(column)
            for column in key
        ]
        return F.struct(*key) <= F.struct(*literals)

    cases = [
        F.when(is_within_bound(row.last), row[name])
        for row in sorted(bounds.collect(), key=lambda r: r.position)
    ]
    return df.withColumn(
        name, F.coalesce(*cases, F.lit(None).cast(bounds.schema[name].dataType))
    )


def _split_at(
    position: Column, percents: Mapping[str, int], bounds: Sequence[Column | int]
) -> Column:
    *splits, last_split = percents
    return F.coalesce(
        *[F.when(position < bound, name) for name, bound in zip(splits, bounds)],
        F.lit(last_split),
    )
