"""Deduplication by key. Rows are reduced map-side first, so no task receives all the rows of a hot key."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.joins import split_by_keys
from skyledger.sources.scratch import materialize


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible duplicates on ``keys`` and rows known to be unique. Reads ``df`` three times.

    Only key hashes are shuffled. Hash collisions add false positives, so the caller must compare the full keys.
    """
    hashed_df = df.withColumn("_digest", F.xxhash64(*keys))
    duplicate_hashes_df = materialize(
        hashed_df.groupBy("_digest").count().filter("count > 1").select("_digest")
    )
    candidates_df, unique_df = split_by_keys(
        hashed_df, duplicate_hashes_df, ["_digest"]
    )
    return candidates_df.drop("_digest"), unique_df.drop("_digest")


def keep_last(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key."""
    return top_per_group(
        df, keys, [F.desc(name) for name in order_by], 1, "_place"
    ).drop("_place")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows for each key, with the row number in ``rank_col``.

    Spark turns a filter on ``row_number`` into a top-k per task before the shuffle, for k up to 1000.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {k}")


def keep_first_and_count(
    df: DataFrame, keys: Sequence[str], order_by: str, count_col: str
) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key, with the number of dropped rows in ``count_col``."""
    grouped_df = df.groupBy(*keys).agg(
        F.min_by(F.struct(*df.columns), order_by).alias("_first"),
        (F.count("*") - 1).alias(count_col),
    )
    return grouped_df.select("_first.*", count_col)


def drop_local_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on ``key`` within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side step, so a burst of duplicates would all go to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), value_set=batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema)
