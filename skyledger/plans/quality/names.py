"""Audit country and location names. Results are advisory, since similar names can be different countries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import ordered_list
from skyledger.functions.text import fold, is_non_ascii
from skyledger.operators.dedupe import top_per_group
from skyledger.operators.joins import lookup_join
from skyledger.operators.similarity import find_best_matches, find_similar_pairs
from skyledger.plans.quality.profiles import data_sufficiency, missing_values
from skyledger.session import run_concurrently
from skyledger.sources.schemas import SOURCE_COLUMNS
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import read_table
from skyledger.sources.workspace import Workspace

# Minimum similarity score for a match in each check.
SUGGESTION_THRESHOLD = 0.6
TRIAGE_THRESHOLD = 0.5
DUPLICATE_THRESHOLD = 0.85
LOCATION_MATCH_THRESHOLD = 0.9

RARE_NAME_THRESHOLD = 100
MAX_COUNTRIES_SHOWN = 5


def count_country_names(readings: DataFrame) -> DataFrame:
    """Return each raw country ``name`` with its row count in ``records``."""
    counts = (
        readings.filter("country IS NOT NULL")
        .groupBy(F.col("country").alias("name"))
        .count()
    )
    return materialize(counts.withColumnRenamed("count", "records"))


def match_to_reference(
    names: DataFrame, countries: DataFrame, threshold: float, k: int
) -> DataFrame:
    """Left join ``names`` to their top ``k`` reference countries from ``find_best_matches``; unmatched names get nulls."""
    reference = countries.select(
        F.col("country").alias("name"), fold("country").alias("text")
    )
    return names.join(
        find_best_matches(
            names.withColumn("text", fold("name")), reference, threshold, k
        ),
        "name",
        "left",
    )


def classify_name_matches(names: DataFrame, countries: DataFrame) -> DataFrame:
    """Return one 'exact' match, up to three 'similar' matches, or a 'none' row for each name."""
    return match_to_reference(names, countries, SUGGESTION_THRESHOLD, k=3).selectExpr(
        "name AS raw_name",
        "coalesce(match_rank, 1) AS match_rank",
        "CASE WHEN is_exact THEN 'exact' WHEN NOT is_exact THEN 'similar' ELSE 'none' END AS match_type",
        "match AS matched_country",
        "score",
    )


def triage_names(names: DataFrame, countries: DataFrame) -> DataFrame:
    """Classify each rare or non-ASCII name as 'valid', 'maybe' (with a suggested match) or 'unknown'."""
    flagged = names.withColumns(
        {
            "is_rare": F.col("records") < RARE_NAME_THRESHOLD,
            "is_non_ascii": is_non_ascii("name"),
        }
    )
    return match_to_reference(
        flagged.filter("is_rare OR is_non_ascii"), countries, TRIAGE_THRESHOLD, k=1
    ).selectExpr(
        "name AS raw_name",
        "records",
        "is_rare",
        "is_non_ascii",
        "CASE WHEN is_exact THEN 'valid' WHEN NOT is_exact THEN 'maybe' ELSE 'unknown' END AS verdict",
        "match AS suggestion",
        "score",
    )


def find_near_duplicates(names: DataFrame) -> DataFrame:
    """Return near-duplicate name pairs, ignoring case, with the record count of each name."""
    pairs = find_similar_pairs(
        names.withColumn("text", F.lower("name")), None, DUPLICATE_THRESHOLD
    )
    pairs = materialize(pairs.toDF("country_1", "country_2", "similarity"))
    for side, other_side in ((1, 2), (2, 1)):
        counts = names.selectExpr(
            f"name AS country_{side}", f"records AS records_{side}"
        )
        pairs = lookup_join(pairs, counts, [f"country_{side}"], f"country_{other_side}")
    return pairs.select(
        "country_1", "country_2", "records_1", "records_2", "similarity"
    )


def find_multi_country_locations(readings: DataFrame) -> DataFrame:
    """Return location names found in multiple countries, with the country count and the first few countries seen."""
    non_null = readings.filter("location_name IS NOT NULL AND country IS NOT NULL")
    pairs = materialize(
        non_null.groupBy("location_name", "country").agg(
            F.min("row_id").alias("first_row")
        )
    )
    counts = (
        pairs.groupBy("location_name")
        .agg(F.count("*").alias("country_count"))
        .filter("country_count > 1")
    )
    earliest = top_per_group(
        pairs, ["location_name"], ["first_row"], MAX_COUNTRIES_SHOWN, "place"
    )
    first_countries = earliest.groupBy("location_name").agg(
        ordered_list("country", "place").alias("first_countries")
    )
    return counts.join(first_countries, "location_name")


def find_country_like_locations(readings: DataFrame, countries: DataFrame) -> DataFrame:
    """Return locations whose best country name match meets the threshold and is not their own country."""
    locations = (
        readings.filter("location_name IS NOT NULL AND country IS NOT NULL")
        .groupBy(F.col("location_name").alias("name"))
        .agg(
            F.min_by("country", "row_id").alias("in_country"),
            F.count("*").alias("records"),
        )
    )
    return (
        match_to_reference(
            materialize(locations), countries, LOCATION_MATCH_THRESHOLD, k=1
        )
        .filter("lower(match) != lower(in_country)")
        .selectExpr(
            "name AS location_name",
            "in_country",
            "match AS looks_like_country",
            "score",
            "records",
        )
    )


def recommend_name_fixes(
    names: DataFrame, countries: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Recommend name corrections from fuzzy matches, known aliases and case variants, in that order of precedence."""
    fuzzy_matches = match_to_reference(
        names, countries, SUGGESTION_THRESHOLD, k=1
    ).filter("NOT is_exact")
    renames = fuzzy_matches.selectExpr(
        "name", "records", "match AS to_name", "true AS is_rename"
    )

    normalized = names.withColumn("text", fold("name"))
    alias_matches = lookup_join(
        normalized, aliases.toDF("text", "to_name"), ["text"], "name", "inner"
    )
    unmatched = normalized.join(
        countries.selectExpr("country AS name"), "name", "left_anti"
    )
    reference = countries.groupBy(F.lower("country").alias("text")).agg(
        F.min("country").alias("to_name")
    )
    case_matches = lookup_join(unmatched, reference, ["text"], "name", "inner")
    typos = alias_matches.unionByName(case_matches).selectExpr(
        "name", "records", "to_name", "false AS is_rename"
    )

    return (
        renames.unionByName(typos)
        .filter("name != to_name")
        .groupBy("name", "to_name", "records")
        .agg(F.max("is_rename").alias("is_rename"))
        .selectExpr(
            "name AS from_name",
            "to_name",
            "IF(is_rename, 'Rename country', 'Fix typo/format') AS action",
            "records AS affected_records",
            f"IF(is_rename AND records <= {RARE_NAME_THRESHOLD}, 'Medium', 'High') AS priority",
        )
    )


def country_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each country name to the reference list, returning an exact match, up to three fuzzy matches, or none."""
    workspace = Workspace(spark, data_dir)
    return classify_name_matches(
        count_country_names(workspace.source("observations")),
        workspace.source("countries"),
    )


def rare_country_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify rare and non-ASCII country names as valid, likely misspelled or unknown."""
    workspace = Workspace(spark, data_dir)
    return triage_names(
        count_country_names(workspace.source("observations")),
        workspace.source("countries"),
    )


def near_duplicate_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of near-duplicate country names that may refer to the same country."""
    return find_near_duplicates(
        count_country_names(read_table(spark, data_dir, "observations"))
    )


def locations_in_many_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location names in more than one country, a sign of misspelled countries or ambiguous locations."""
    return find_multi_country_locations(read_table(spark, data_dir, "observations"))


def locations_named_like_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations whose name resembles another country's name, a likely data entry error."""
    workspace = Workspace(spark, data_dir)
    return find_country_like_locations(
        workspace.source("observations"), workspace.source("countries")
    )


def data_quality_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend country name corrections and save them as CSV along with the other audit reports."""
    workspace = Workspace(spark, data_dir, output_dir)
    readings = workspace.source("observations")
    sufficiency = materialize(data_sufficiency(readings).drop("missing_pct"))
    names = sufficiency.selectExpr("country AS name", "records")
    fixes = materialize(
        recommend_name_fixes(
            names, workspace.source("countries"), workspace.source("country_aliases")
        )
    )
    reports = {
        "cleaning_recommendations": fixes.orderBy(
            "priority", F.desc("affected_records"), "from_name"
        ),
        "missing_values": missing_values(readings, SOURCE_COLUMNS),
        "country_days": sufficiency,
        "insufficient_countries": sufficiency.filter("NOT is_sufficient"),
    }
    run_concurrently(
        spark,
        *[
            partial(workspace.outputs.write_csv, name, report)
            for name, report in reports.items()
        ],
    )
    return fixes
