"""Join strategies that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.scratch import materialize
from skyledger.sources.sizing import (
    estimated_bytes,
    fits_broadcast,
    is_scan,
    shuffle_partitions,
)

ROWS_PER_SALT = 2_000
SALTS_PER_PARTITION = 32
MAX_SALTED_KEYS = 10_000
STREAM_SALTS = 32
RANGE_BUCKET_SIZE = 32
ROWS_PER_TILE = 1_000
FILTER_WORDS = 2**19


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    row_key: str,
    how: str = "left",
) -> DataFrame:
    """Join skewed ``facts`` to a ``dimension`` that has few rows per key but any number of keys.

    The dimension is broadcast if it is small enough. Otherwise the hot keys are salted by
    ``row_key``, a column that distinguishes fact rows with the same join key.
    """
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(on), how)
    return salted_join(facts, dimension, on, row_key, how)


def sparse_lookup_join(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], row_key: str
) -> DataFrame:
    """Run a left ``lookup_join`` where few fact rows match, shuffling only the candidate matches.

    A dimension too large to broadcast is first filtered to the keys in ``facts``, which often makes it small enough.
    """
    if not facts.isStreaming and not fits_broadcast(dimension):
        facts = facts if is_scan(facts) else materialize(facts)
        dimension = materialize(
            dimension.join(facts.select(*on).distinct(), list(on), "left_semi")
        )
    if facts.isStreaming or fits_broadcast(dimension):
        return lookup_join(facts, dimension, on, row_key)
    candidates_df, unmatched_df = split_by_keys(facts, dimension, on)
    return salted_join(candidates_df, dimension, on, row_key).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def prefiltered_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a 'left' or 'left_anti' join without shuffling most unmatched rows. Join key types must match."""
    if fits_broadcast(lookup_df):
        return rows.join(lookup_df, list(on), how)
    candidates_df, unmatched_df = split_by_keys(rows, lookup_df, on)
    return candidates_df.join(lookup_df, list(on), how).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def split_by_keys(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and definite non-matches, without shuffling ``rows``.

    Uses a blocked Bloom filter: each key sets two bits in one of ``FILTER_WORDS`` words, so the broadcast size
    is bounded. The false positive rate grows with the number of keys, reaching about 20% at ten million.
    """
    key_hash = f"xxhash64({', '.join(on)})"
    word_index = F.expr(f"pmod(shiftright({key_hash}, 12), {FILTER_WORDS}) AS _word")
    bitmask = f"(shiftleft(1L, int({key_hash} & 63)) | shiftleft(1L, int(shiftright({key_hash}, 6) & 63)))"
    bloom_filter_df = keys.groupBy(word_index).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    joined_df = rows.select("*", word_index).join(
        F.broadcast(bloom_filter_df), "_word", "left"
    )
    may_match = F.expr(f"(coalesce(_bits, 0) & {bitmask}) = {bitmask}")
    return joined_df.filter(may_match).drop("_word", "_bits"), joined_df.filter(
        ~may_match
    ).drop("_word", "_bits")


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    row_key: str,
    how: str = "left",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a shuffle join that salts each hot key into buckets of at least ``rows_per_salt`` fact rows.

    Only dimension rows with hot keys are replicated, and only as much as is needed to balance the shuffle
    partitions. Keys outside the ``MAX_SALTED_KEYS`` most frequent are too small to cause skew and are not
    salted. Streaming input cannot be counted in advance, so all its keys get the same number of salts.
    """
    on = list(on)
    if facts.isStreaming:
        facts, dimension = (
            df.withColumn("_salts", F.lit(STREAM_SALTS)) for df in (facts, dimension)
        )
    else:
        facts = facts if is_scan(facts) else materialize(facts)
        max_salts = SALTS_PER_PARTITION * shuffle_partitions(facts)
        salt_counts_df = facts.groupBy(*on).agg(
            F.expr(f"least(count(*) div {rows_per_salt}, {max_salts}) AS _salts")
        )
        hot_keys_df = materialize(
            salt_counts_df.filter("_salts > 1")
            .orderBy(F.desc("_salts"))
            .limit(MAX_SALTED_KEYS)
        )
        facts, dimension = (
            df.join(F.broadcast(hot_keys_df), on, "left") for df in (facts, dimension)
        )
    # Fact rows with a null join key never match, so they can go to any partition.
    has_null_key = " OR ".join(f"{name} IS NULL" for name in on)
    salt = f"IF({has_null_key}, xxhash64({row_key}), pmod(xxhash64({row_key}), coalesce(_salts, 1)))"
    salted_df = facts.withColumn("_salt", F.expr(salt)).drop("_salts")
    replicated_df = dimension.withColumn(
        "_salt", F.expr("explode(sequence(0L, coalesce(_salts, 1) - 1))")
    ).drop("_salts")
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    row_keys: tuple[str, str],
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Run an inner join on keys that may be heavily skewed on both sides.

    Unless ``right`` can be broadcast, each side of a hot key is hashed by its row key into tiles of
    about ``rows_per_tile`` rows, and each pair of tiles is joined independently.
    """
    on = list(on)
    if fits_broadcast(right):
        return left.join(F.broadcast(right), on)
    left, right = (df if is_scan(df) else materialize(df) for df in (left, right))
    tile_counts = [
        df.groupBy(*on).agg(F.expr(f"ceil(count(*) / {rows_per_tile}) AS _tiles{side}"))
        for side, df in enumerate((left, right))
    ]
    hot_keys_df = materialize(
        tile_counts[0].join(tile_counts[1], on).filter("_tiles0 > 1 OR _tiles1 > 1")
    )

    def assign_tiles(df: DataFrame, side: int, other_side: int) -> DataFrame:
        return lookup_join(df, hot_keys_df, on, row_keys[side]).selectExpr(
            *df.columns,
            f"pmod(xxhash64({row_keys[side]}), coalesce(_tiles{side}, 1)) AS _tile{side}",
            f"explode(sequence(0L, coalesce(_tiles{other_side}, 1) - 1)) AS _tile{other_side}",
        )

    return (
        assign_tiles(left, 0, 1)
        .join(assign_tiles(right, 1, 0), [*on, "_tile0", "_tile1"])
        .drop("_tile0", "_tile1")
    )


def range_join(
    intervals: DataFrame,
    points: DataFrame,
    on: Sequence[str],
    row_key: str,
    bounds: tuple[str, str],
    position: str,
) -> DataFrame:
    """Join each interval to the points with the same key whose ``position`` lies within its ``bounds``.

    Positions and bounds are integer SQL expressions, such as day numbers, and each key must have
    at most one point per position. Intervals are clipped to the range of the points and split into
    buckets, which makes this an equi-join whose cost scales with the output size.
    """
    lower, upper = bounds
    min_pos, max_pos = points.selectExpr(
        f"coalesce(min({position}), 0)", f"coalesce(max({position}), 0)"
    ).first()
    start = f"greatest({lower}, {min_pos})"
    end = f"least({upper}, {max_pos})"
    buckets = f"explode(sequence(floor({start} / {RANGE_BUCKET_SIZE}), floor({end} / {RANGE_BUCKET_SIZE})))"
    overlapping_df = intervals.filter(f"{lower} <= {upper} AND {start} <= {end}")
    interval_buckets_df = materialize(
        overlapping_df.withColumn("_bucket", F.expr(buckets))
    )
    point_buckets_df = points.withColumn(
        "_bucket", F.expr(f"floor({position} / {RANGE_BUCKET_SIZE})")
    )
    if fits_broadcast(interval_buckets_df) and estimated_bytes(
        interval_buckets_df
    ) < estimated_bytes(points):
        joined_df = F.broadcast(interval_buckets_df).join(
            point_buckets_df, [*on, "_bucket"]
        )
    else:
        joined_df = lookup_join(
            interval_buckets_df, point_buckets_df, [*on, "_bucket"], row_key, "inner"
        )
    return joined_df.filter(f"{position} BETWEEN {lower} AND {upper}").drop("_bucket")
