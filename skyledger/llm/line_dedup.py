"""Remove boilerplate lines that appear on many distinct sites, using only built-in DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.documents import KEY_COLUMNS, key_columns, unpack_row, pack_row
from skyledger.operators.joins import lookup_join, split_by_keys
from skyledger.sources.scratch import materialize

SKETCH_BITS = 12

_WHITESPACE = " \t\n\v\f\r"
# Skip the exact count only if the estimate is this many standard errors plus this many sites from the threshold.
_SAFE_ERRORS, _SAFE_SITES = 8, 2


def remove_boilerplate(
    docs: DataFrame,
    *,
    site: str = "source",
    min_sites: int = 10,
    sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Remove lines from ``text`` that occur on at least ``min_sites`` distinct sites.

    Text is split on line feeds, and lines are trimmed for comparison. Blank lines are kept, as are
    lines on fewer sites, regardless of how often they repeat. Adds ``n_lines`` and ``n_lines_removed``.

    All rows are returned regardless of id, including duplicates. Null text stays null and has zero lines;
    an empty string has one. Rows with a null site are cleaned but do not contribute to site counts.
    Empty input returns no rows. A document's lines must fit in executor memory, and unmodified texts
    are not shuffled. Other columns pass through; existing columns with either new name are overwritten.
    """
    lines = materialize(hash_lines(docs, site))
    boilerplate = materialize(
        find_boilerplate_lines(
            lines, build_site_sketches(lines, sketch_bits), min_sites, sketch_bits
        )
    )
    matched_lines = lookup_join(
        lines.drop("site"), boilerplate, ["line_hash"], "doc_rank", "left_semi"
    )
    removals = materialize(
        matched_lines.groupBy(*KEY_COLUMNS).agg(
            F.collect_set("line_number").alias("removed")
        )
    )

    candidates, unchanged = split_by_keys(
        docs.select(pack_row(), *key_columns()), removals, KEY_COLUMNS
    )
    rows = candidates.join(removals, KEY_COLUMNS, "left").unionByName(
        unchanged, allowMissingColumns=True
    )
    with_lines = rows.select("row", "removed", F.split("row.text", "\n").alias("lines"))
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda index: F.col("lines")[index]), "\n"
    )
    return unpack_row(
        with_lines,
        text=F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(
            cleaned_text
        ),
        n_lines=_array_size_or_zero("lines"),
        n_lines_removed=_array_size_or_zero("removed"),
    )


def hash_lines(docs: DataFrame, site: str = "source") -> DataFrame:
    """Return the row key, ``site``, ``line_number`` and 128-bit ``line_hash`` of each non-blank line."""
    keyed = docs.select(
        *key_columns(), F.col(site).cast("string").alias("site"), "text"
    )
    lines = keyed.select(
        *KEY_COLUMNS,
        "site",
        F.posexplode(F.split("text", "\n")).alias("line_number", "line")
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(_WHITESPACE))).filter(
        F.col("line") != ""
    )
    return trimmed.select(
        *KEY_COLUMNS, "site", "line_number", F.unhex(F.md5("line")).alias("line_hash")
    )


def build_site_sketches(lines: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Build a HyperLogLog sketch of each line's sites. Partial aggregation prevents skew from frequent lines."""
    # The sketch ignores empty strings, so add a prefix to make an empty site name count.
    site = F.concat(F.lit("/"), "site")
    return lines.groupBy("line_hash").agg(
        F.hll_sketch_agg(site, sketch_bits).alias("sites")
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge a union of sketch tables, such as those from separate crawls, into one sketch per line."""
    return sketches.groupBy("line_hash").agg(F.hll_union_agg("sites").alias("sites"))


def find_boilerplate_lines(
    lines: DataFrame,
    sketches: DataFrame,
    min_sites: int,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Return hashes of lines on at least ``min_sites`` sites, verifying borderline estimates with an exact count."""
    error_margin = _SAFE_SITES + min_sites * _SAFE_ERRORS * 1.04 / 2 ** (
        sketch_bits / 2
    )
    excess = sketches.select(
        "line_hash", (F.hll_sketch_estimate("sites") - min_sites).alias("excess")
    )
    candidates = materialize(excess.filter(F.col("excess") >= -error_margin))
    borderline = candidates.filter(F.col("excess") <= error_margin).select("line_hash")
    borderline_lines = lookup_join(
        lines.select("line_hash", "site", "doc_rank"),
        borderline,
        ["line_hash"],
        "doc_rank",
        "left_semi",
    )
    exact_counts = borderline_lines.groupBy("line_hash").agg(
        F.count_distinct("site").alias("n_sites")
    )
    confirmed = exact_counts.filter(F.col("n_sites") >= min_sites).select("line_hash")
    return (
        candidates.filter(F.col("excess") > error_margin)
        .select("line_hash")
        .union(confirmed)
    )


def _array_size_or_zero(column: str) -> Column:
    return F.coalesce(F.array_size(column), F.lit(0)).cast("bigint")
