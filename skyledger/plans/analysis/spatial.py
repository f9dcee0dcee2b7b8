"""Spatial aggregates and samples for map visualisations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import drop_null_rows, first_non_null
from skyledger.operators.binning import equal_width_bins
from skyledger.operators.splits import SEED, sample_rows
from skyledger.plans.preparation.cleaning import (
    normalise_countries,
    aggregate_by_country,
)
from skyledger.sources.schemas import TEMPERATURE
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import read_table
from skyledger.sources.workspace import Workspace


def spatial_summary(
    readings: DataFrame, country_fixes: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return the mean temperature, mean coordinates and ISO code (empty if unknown) per normalised country."""
    mean_columns = {"avg_temp": TEMPERATURE, "lat": "latitude", "lon": "longitude"}
    count_exprs = [
        f"bigint({column} IS NOT NULL) AS {column}_count"
        for column in mean_columns.values()
    ]
    agg_inputs = readings.filter("country IS NOT NULL").selectExpr(
        "country", *mean_columns.values(), *count_exprs
    )
    means = aggregate_by_country(agg_inputs, country_fixes, []).selectExpr(
        "country",
        *[
            f"try_divide({column}, {column}_count) AS {alias}"
            for alias, column in mean_columns.items()
        ],
    )
    return means.join(
        countries.select("country", "iso_code"), "country", "left"
    ).fillna({"iso_code": ""})


def location_means(readings: DataFrame) -> DataFrame:
    """Compute the mean temperature per coordinate pair, with its first non-null location name and country."""
    coordinate_columns = ["latitude", "longitude"]
    label_columns = ["location_name", "country"]
    # Aggregating strings requires a sort, so pre-aggregate with the labels as grouping keys.
    partial_aggs = (
        drop_null_rows(readings, coordinate_columns)
        .groupBy(*coordinate_columns, *label_columns)
        .agg(
            F.sum(TEMPERATURE).alias("total"),
            F.count(TEMPERATURE).alias("n"),
            F.min("row_id").alias("row_id"),
        )
    )
    return partial_aggs.groupBy(*coordinate_columns).agg(
        F.expr("try_divide(sum(total), sum(n)) AS temp_mean"),
        *[first_non_null(label, "row_id").alias(label) for label in label_columns],
    )


def country_spatial_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each country's mean temperature, mean coordinates and ISO code as CSV for the world map."""
    workspace = Workspace(spark, data_dir, output_dir)
    summary = materialize(
        spatial_summary(
            *map(workspace.source, ("observations", "country_fixes", "countries"))
        )
    )
    workspace.outputs.write_csv("spatial_summary", summary)
    return summary


def location_temperature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the temperature at every observed coordinate pair."""
    workspace = Workspace(spark, data_dir)
    means = location_means(workspace.source("observations"))
    return normalise_countries(
        means, workspace.source("country_fixes"), row_key="latitude, longitude"
    )


def latitude_band_temperatures(
    spark: SparkSession, data_dir: str, *, bands: int = 18
) -> DataFrame:
    """Average the temperature in equal-width bands over the observed range of latitudes."""
    readings = read_table(spark, data_dir, "observations")
    mean = F.avg(TEMPERATURE).alias("temp_mean")
    return equal_width_bins(
        readings, "latitude", bands, mean, prefix="band", upper_edge_inside=True
    )


def sample_observations(
    spark: SparkSession, data_dir: str, *, size: int = 10_000, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible uniform sample of geolocated temperatures for maps and scatter plots."""
    readings = read_table(spark, data_dir, "observations").select(
        "row_id", "latitude", "longitude", TEMPERATURE
    )
    return sample_rows(drop_null_rows(readings), ["row_id"], size, seed)
