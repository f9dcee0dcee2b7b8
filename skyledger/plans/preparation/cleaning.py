"""Normalise country names and text, impute missing values and add row-level features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.calendar import (
    TIME_CYCLES,
    time_features,
    epoch_to_utc_timestamp,
)
from skyledger.functions.columns import (
    existing_columns,
    drop_null_rows,
    double_array,
    count_nulls_per_row,
    numeric_columns,
)
from skyledger.functions.geo import READING_ZONES, latitude_features
from skyledger.functions.text import strip, title_case
from skyledger.operators.dedupe import split_duplicate_candidates
from skyledger.operators.interpolation import interpolate
from skyledger.operators.joins import sparse_lookup_join
from skyledger.operators.quantiles import column_medians, fill_nulls
from skyledger.session import tune_for_wide_rows
from skyledger.sources.schemas import (
    AIR_QUALITY_COLUMNS,
    NUMERIC_COLUMNS,
    SOURCE_COLUMNS,
)
from skyledger.sources.scratch import materialize
from skyledger.sources.sizing import fits_broadcast
from skyledger.sources.workspace import Workspace

# Columns that duplicate another column in different units or are not useful as model features.
REDUNDANT_COLUMNS = [
    "temperature_fahrenheit",
    "feels_like_fahrenheit",
    "wind_mph",
    "gust_mph",
    "precip_in",
    "pressure_in",
    "visibility_miles",
    "air_quality_gb_defra_index",
    "air_quality_pm10",
    "air_quality_us_epa_index",
    "location_name",
    "timezone",
    "moonrise",
    "moonset",
    "moon_illumination",
    "last_updated",
]

# Measures in the ensemble's feature vector, in order, mapped to their defaults for missing values.
VECTOR_MEASURES = {
    "humidity": 60,
    "latitude": None,
    "uv_index": 5,
    "pressure_mb": 1013.25,
    "longitude": None,
    "wind_mph": 6.2,
    "gust_mph": 9.3,
    "air_quality_ozone": 50,
    "air_quality_pm10": 25,
    "gust_kph": 15,
    "cloud": 50,
    "air_quality_carbon_monoxide": 200,
    "air_quality_pm2_5": 15,
    "wind_degree": 180,
    "visibility_km": 10,
}


def normalise_countries(
    readings: DataFrame, country_fixes: DataFrame, row_key: str = "row_id"
) -> DataFrame:
    """Replace each country that equals a ``raw_name`` exactly; replacements are not chained."""
    return _apply_country_mapping(
        sparse_lookup_join(
            readings, _country_mapping(country_fixes), ["country"], row_key
        ),
        readings.columns,
    )


def normalise_summary_countries(
    summary: DataFrame, country_fixes: DataFrame
) -> DataFrame:
    """Like ``normalise_countries``, but for aggregated data with few rows per country and so no key skew."""
    return _apply_country_mapping(
        summary.join(_country_mapping(country_fixes), "country", "left"),
        summary.columns,
    )


def aggregate_by_country(
    rows: DataFrame,
    country_fixes: DataFrame | None,
    by: Sequence[str],
    **agg_overrides: str,
) -> DataFrame:
    """Group by normalised ``country`` and ``by``, summing other columns unless set in ``agg_overrides``.

    Overrides must be able to merge their own partial results, as ``min`` does. If ``country_fixes`` is too
    large to broadcast, rows are pre-aggregated by raw country name, so only partial aggregates are shuffled.
    Streaming input allows only one aggregation, so its rows are normalised first, using ``row_id`` as the row key.
    """
    group_keys = ["country", *by]
    agg_exprs = [
        F.expr(agg_overrides.get(name, f"sum({name})")).alias(name)
        for name in rows.drop("row_id", *group_keys).columns
    ]
    if country_fixes and (rows.isStreaming or fits_broadcast(country_fixes)):
        rows = normalise_countries(rows, country_fixes)
    elif country_fixes:
        rows = normalise_summary_countries(
            rows.groupBy(*group_keys).agg(*agg_exprs), country_fixes
        )
    return rows.groupBy(*group_keys).agg(*agg_exprs)


def _country_mapping(country_fixes: DataFrame) -> DataFrame:
    return country_fixes.selectExpr("raw_name AS country", "country AS _fixed")


def _apply_country_mapping(joined: DataFrame, columns: Sequence[str]) -> DataFrame:
    return joined.withColumn("country", F.coalesce("_fixed", "country")).selectExpr(
        *columns
    )


def normalise_readings(readings: DataFrame) -> DataFrame:
    """Trim and title-case ``condition_text`` and add ``obs_date``."""
    condition = title_case(strip("condition_text"))
    return readings.withColumns(
        {"condition_text": condition, "obs_date": F.to_date("last_updated")}
    )


def clean(readings: DataFrame, country_fixes: DataFrame) -> DataFrame:
    """Normalise country names, then apply ``normalise_readings``."""
    return normalise_readings(normalise_countries(readings, country_fixes))


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate on the source columns, keeping the lowest ``row_id`` and a ``_copies`` count.

    Only candidate duplicates are shuffled.
    """
    key = existing_columns(readings, SOURCE_COLUMNS)
    dtypes = dict(readings.dtypes)
    candidates, unique_rows = split_duplicate_candidates(readings, key)
    deduplicated = candidates.groupBy(*key).agg(
        F.min("row_id").alias("row_id"), F.count("*").alias("_copies")
    )
    # Adding zero normalises -0.0 to 0.0, matching groupBy.
    select_exprs = [
        f"{name} + 0D AS {name}" if dtypes[name] == "double" else name for name in key
    ]
    return unique_rows.selectExpr(*select_exprs, "row_id", "1L AS _copies").unionByName(
        deduplicated
    )


def prepare(
    readings: DataFrame,
    keep: Sequence[str] = SOURCE_COLUMNS,
    seen: Observation | None = None,
) -> DataFrame:
    """Deduplicate, impute numeric columns with their exact medians and add time and latitude features.

    Deduplication uses all source columns, but only those in ``keep`` are retained. Nulls are counted while
    the deduplicated rows are written, so medians are computed only for columns with nulls. The ``seen``
    observation collects those null counts and ``initial_rows``.
    """
    columns = existing_columns(readings, keep)
    seen = seen or Observation()
    numeric_cols = [name for name in columns if name in NUMERIC_COLUMNS]
    deduplicated = deduplicate_readings(tune_for_wide_rows(readings))
    null_count_exprs = [
        F.expr(f"count_if({name} IS NULL) AS {name}") for name in numeric_cols
    ]
    observed = deduplicated.select("row_id", "_copies", *columns).observe(
        seen, F.expr("coalesce(sum(_copies), 0) AS initial_rows"), *null_count_exprs
    )
    materialized = materialize(observed.drop("_copies"))
    null_counts = seen.get
    medians = column_medians(
        materialized, [name for name in numeric_cols if null_counts[name]]
    )
    imputed = fill_nulls(materialized, dict.fromkeys(numeric_cols) | medians)
    time_exprs = time_features("last_updated", missing_hour=12)
    cyclical_exprs = {name: time_exprs.pop(name) for name in TIME_CYCLES}
    return imputed.withColumns(
        {
            "country": strip("country"),
            **time_exprs,
            **latitude_features(),
            **cyclical_exprs,
        }
    )


def impute_missing_values(readings: DataFrame) -> DataFrame:
    """Impute air quality with global means, interpolate other columns per location and add ``filled_cells``.

    Readings with a null country, location or timestamp are not interpolated.
    """
    location_keys = ["country", "location_name"]
    time_col = "last_updated"
    means = (
        readings.agg(*[F.avg(name).alias(name) for name in AIR_QUALITY_COLUMNS])
        .first()
        .asDict()
    )
    numeric_cols = [name for name in NUMERIC_COLUMNS if name not in means]
    text_cols = [
        name
        for name in SOURCE_COLUMNS
        if name not in (*location_keys, time_col, *NUMERIC_COLUMNS)
    ]
    mean_imputed = fill_nulls(
        readings.withColumn("_nulls", count_nulls_per_row(SOURCE_COLUMNS)),
        dict.fromkeys(numeric_cols) | means,
    )
    has_null_key = count_nulls_per_row([*location_keys, time_col]) > 0
    imputed = interpolate(
        mean_imputed.filter(~has_null_key),
        location_keys,
        time_col,
        "row_id",
        numeric_cols,
        text_cols,
    ).unionByName(mean_imputed.filter(has_null_key))
    return imputed.select(
        *readings.columns,
        (F.col("_nulls") - count_nulls_per_row(SOURCE_COLUMNS)).alias("filled_cells"),
    )


def engineer(cleaned: DataFrame) -> DataFrame:
    """Drop any redundant columns and add UTC time and latitude features."""
    return (
        cleaned.drop("obs_date", *REDUNDANT_COLUMNS)
        .withColumn("_utc", epoch_to_utc_timestamp("last_updated_epoch"))
        .withColumns({**time_features("_utc", year_days=366), **latitude_features()})
        .drop("_utc")
    )


def build_feature_vectors(
    readings: DataFrame, key: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return ``key`` and 25 ``features`` per reading with coordinates and a timestamp; measures are optional."""
    missing_columns = {
        name: F.lit(None) for name in VECTOR_MEASURES if name not in readings.columns
    }
    valid_rows = drop_null_rows(
        readings, ["latitude", "longitude", "last_updated"]
    ).withColumns(missing_columns)
    geo_features = {
        **latitude_features(),
        "climate_zone_encoded": READING_ZONES.code("latitude"),
    }
    enriched = fill_nulls(valid_rows, VECTOR_MEASURES).withColumns(
        {**time_features("last_updated"), **geo_features}
    )
    return enriched.select(
        *key,
        double_array([*VECTOR_MEASURES, *TIME_CYCLES, *geo_features]).alias("features"),
    )


def fixed_readings(workspace: Workspace) -> DataFrame:
    """Load all readings and normalise their country names."""
    return normalise_countries(
        workspace.source("observations"), workspace.source("country_fixes")
    )


def save_prepared(workspace: Workspace) -> DataFrame:
    """Save the prepared readings and the run statistics collected during the write."""
    input_metrics = Observation()
    output_metrics = Observation()
    df = prepare(workspace.source("observations"), seen=input_metrics)
    metric_exprs = F.count("*").alias("rows"), F.sum(
        count_nulls_per_row(df.columns)
    ).alias("nulls")
    prepared = workspace.save(
        "prepared_observations", df.observe(output_metrics, *metric_exprs)
    )
    statistics = {
        "initial_rows": input_metrics.get["initial_rows"],
        "final_rows": output_metrics.get["rows"],
        "columns": len(prepared.columns),
        "numeric_columns": len(numeric_columns(prepared)),
        "missing_cells": output_metrics.get["nulls"] or 0,
        "countries": prepared.agg(F.count_distinct("country")).first()[0],
    }
    workspace.outputs.write_document("preparation_statistics", statistics)
    return prepared


def save_cleaned(workspace: Workspace) -> DataFrame:
    return workspace.save(
        "cleaned_observations",
        clean(workspace.source("observations"), workspace.source("country_fixes")),
    )


def prepare_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the deduplicated, median-imputed readings along with run statistics."""
    return save_prepared(Workspace(spark, data_dir, output_dir))


def clean_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save all readings with normalised country names and condition text, plus their observation date."""
    return save_cleaned(Workspace(spark, data_dir, output_dir))


def interpolate_missing_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save all readings with missing values imputed from each location's time series."""
    workspace = Workspace(spark, data_dir, output_dir)
    return workspace.save(
        "repaired_observations", impute_missing_values(workspace.source("observations"))
    )


def engineer_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save a feature table for modelling from the saved cleaned readings."""
    workspace = Workspace(spark, data_dir, output_dir)
    return workspace.save(
        "engineered_features",
        engineer(workspace.saved("cleaned_observations") or save_cleaned(workspace)),
    )


def default_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ensemble's feature vector for each reading, using defaults for missing measures."""
    return build_feature_vectors(Workspace(spark, data_dir).source("observations"))
