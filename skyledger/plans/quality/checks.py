"""Row-level checks: range validation, timestamp deduplication and anomaly filtering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.dedupe import keep_first_and_count
from skyledger.operators.rules import (
    Range,
    filter_in_range,
    range_violations,
    violations,
)
from skyledger.sources.tables import nan_to_null, read_table, scan_table
from skyledger.sources.workspace import Workspace

COORDINATE_RANGES = {"latitude": Range(-90, 90), "longitude": Range(-180, 180)}

# Physically plausible ranges for weather measures.
WEATHER_RANGES = {
    "humidity": Range(0, 100),
    "pressure_mb": Range(900, 1100),
    "wind_kph": Range(0),
    "cloud": Range(0, 100),
    "precip_mm": Range(0),
    "uv_index": Range(0, 15),
    "visibility_km": Range(0),
}
READING_RANGES = {"temperature_celsius": Range(-60, 60), **WEATHER_RANGES}

# Typical weather ranges; readings outside these bounds are anomalies.
NORMAL_WEATHER_RANGES = {
    "temperature_celsius": Range(0.7, 44.7),
    "humidity": Range(0, 100),
    "pressure_mb": Range(998, 1030),
    "wind_kph": Range(0, 35.25),
    "precip_mm": Range(0, 50),
    "uv_index": Range(0, 14.7),
}


def split_valid(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split readings into valid rows and invalid rows with their ``violations``. Only coordinates must be non-null."""
    violation_flags = {
        **range_violations(COORDINATE_RANGES, required=True),
        **range_violations(READING_RANGES),
    }
    is_invalid = F.greatest(*violation_flags.values())
    return readings.filter(~is_invalid), readings.filter(is_invalid).withColumn(
        "violations", violations(violation_flags)
    )


def validate_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save valid readings, quarantine invalid ones and return the violations for each quarantined row."""
    workspace = Workspace(spark, data_dir, output_dir)
    valid, invalid = split_valid(workspace.source("observations"))
    workspace.save("valid_observations", valid)
    return workspace.save("quarantined_observations", invalid).select(
        "row_id", "country", "last_updated", "violations"
    )


def dedupe_country_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by country and timestamp, keeping the first reading received and counting dropped rows."""
    readings = read_table(spark, data_dir, "observations")
    return keep_first_and_count(
        readings, ["country", "last_updated"], "row_id", "dropped_rows"
    )


def filter_anomaly_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the readings whose six main measures are all within ``NORMAL_WEATHER_RANGES``."""
    # NaN fails an upper bound just as null does, so the filter can run first and be pushed down to the scan.
    return nan_to_null(
        filter_in_range(
            scan_table(spark, data_dir, "observations"), NORMAL_WEATHER_RANGES
        )
    )
