"""Build the country dimension: geographic attributes and temperature statistics per country."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.geo import (
    COUNTRY_ZONES,
    ZONE_EDGES,
    latitude_features,
    place_labels,
)
from skyledger.plans.series.daily import (
    build_lag_features,
    load_encoded_features,
    load_complete_days,
    load_daily,
)
from skyledger.sources.schemas import TEMPERATURE
from skyledger.sources.scratch import materialize
from skyledger.sources.workspace import Workspace

MONTHLY_MEAN_COLUMNS = [f"temp_mean_month_{month}" for month in range(1, 13)]
DIMENSION_COLUMNS = [
    "country",
    "latitude",
    "longitude",
    "country_encoded",
    "temp_mean",
    "temp_std",
    "temp_min",
    "temp_max",
    "hemisphere",
    "hemisphere_encoded",
    "climate_zone",
    "climate_zone_encoded",
    "abs_latitude",
    "latitude_normalized",
    "latitude_band",
]
GEO_FEATURES = [
    "abs_latitude",
    "latitude_normalized",
    "hemisphere_encoded",
    "climate_zone_encoded",
]


def geo_features(latitude_col: str) -> dict[str, Column]:
    """Return the latitude-derived features used by the location-aware models."""
    return {
        **latitude_features(latitude_col),
        "climate_zone_encoded": COUNTRY_ZONES.code(latitude_col),
    }


def with_country_geo_features(features: DataFrame) -> DataFrame:
    """Add geographic features and ``climate_zone`` to each daily row, based on its country's mean latitude.

    The window reuses the partitioning of the lag features, whereas a join to the dimension
    would recompute them.
    """
    with_mean_latitude = features.withColumn(
        "_center", F.expr("avg(latitude) OVER (PARTITION BY country)")
    )
    geo_columns = {
        **geo_features("_center"),
        "climate_zone": COUNTRY_ZONES.name("_center"),
    }
    return with_mean_latitude.withColumns(geo_columns).drop("_center")


def country_climate(daily: DataFrame) -> DataFrame:
    """Compute mean coordinates, overall temperature statistics and monthly mean temperatures per country."""
    coords = [F.avg(name).alias(name) for name in ("latitude", "longitude")]
    return daily.groupBy("country").agg(
        *coords, *temperature_statistics(), *monthly_mean_aggregates()
    )


def monthly_mean_aggregates() -> list[Column]:
    """Return a mean temperature aggregate per month, falling back to the overall mean for months without data."""
    return [
        F.expr(
            f"coalesce(avg(IF(month = {month}, {TEMPERATURE}, NULL)), avg({TEMPERATURE})) AS {name}"
        )
        for month, name in enumerate(MONTHLY_MEAN_COLUMNS, start=1)
    ]


def temperature_statistics(column: str = TEMPERATURE) -> list[Column]:
    """Return aggregates for ``temp_mean``, ``temp_std`` (sample standard deviation), ``temp_min`` and ``temp_max``."""
    functions = {"mean": "avg", "std": "stddev_samp", "min": "min", "max": "max"}
    return [
        F.expr(f"{function}({column}) AS temp_{name}")
        for name, function in functions.items()
    ]


def climatological_temperature(date_col: str) -> Column:
    """Look up the mean temperature for the month of ``date_col`` in a ``country_climate`` row."""
    return F.element_at(F.array(*MONTHLY_MEAN_COLUMNS), F.month(date_col))


def country_dimension(daily: DataFrame, codes: DataFrame) -> DataFrame:
    """Return each country's coordinates, code, temperature statistics, zone, hemisphere and 10-degree latitude band."""
    band = F.expr("int(floor(abs(latitude) / 10))")
    geo_columns = {
        **geo_features("latitude"),
        **place_labels("latitude", COUNTRY_ZONES),
        "latitude_band": band,
    }
    return (
        country_climate(daily)
        .join(codes, "country")
        .withColumns(geo_columns)
        .select(*DIMENSION_COLUMNS)
    )


def merge_monthly_means(dimension: DataFrame, daily: DataFrame) -> DataFrame:
    """Join the monthly means of ``daily`` to the dimension, replacing any existing monthly mean columns."""
    merged = dimension.drop(*MONTHLY_MEAN_COLUMNS).join(
        daily.groupBy("country").agg(*monthly_mean_aggregates()), "country", "left"
    )
    return merged.withColumns(
        {name: F.coalesce(name, "temp_mean") for name in MONTHLY_MEAN_COLUMNS}
    )


def zone_statistics(climate: DataFrame) -> DataFrame:
    """Compute the country count and statistics of country mean temperatures per climate zone."""
    zones = climate.select(
        COUNTRY_ZONES.name("latitude").alias("climate_zone"),
        F.col("temp_mean").alias("usual"),
    )
    return zones.groupBy("climate_zone").agg(
        F.count("*").alias("countries"), *temperature_statistics("usual")
    )


def month_statistics(features: DataFrame) -> DataFrame:
    """Compute the mean temperature per country and month, and its ``deviation`` from the country's overall mean."""
    monthly = features.groupBy("country", "month").agg(
        F.count("*").alias("day_count"), *temperature_statistics()
    )
    country_mean = "sum(temp_mean * day_count) OVER (PARTITION BY country) / sum(day_count) OVER (PARTITION BY country)"
    return monthly.drop("temp_min", "temp_max").withColumn(
        "deviation", F.expr(f"temp_mean - {country_mean}")
    )


def load_country_climate(workspace: Workspace, daily: DataFrame) -> DataFrame:
    """Load coordinates and monthly means from the saved country dimension, or compute them from ``daily`` if absent."""
    columns = ["country", "latitude", "longitude", *MONTHLY_MEAN_COLUMNS]
    saved = workspace.saved("country_dimension")
    return (
        saved.select(*columns)
        if saved
        else materialize(country_climate(daily).select(*columns))
    )


def country_location_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the country dimension, including monthly means, and the climate zone metadata."""
    workspace = Workspace(spark, data_dir, output_dir)
    features, codes = load_encoded_features(workspace)
    daily = materialize(
        features.select("country", "month", "latitude", "longitude", TEMPERATURE)
    )
    statistics = workspace.save("country_statistics", country_dimension(daily, codes))
    dimension = workspace.save(
        "country_dimension", merge_monthly_means(statistics, daily)
    )

    stats_by_zone = {
        row.climate_zone: row.asDict() for row in zone_statistics(dimension).collect()
    }
    zone_metadata = {
        "codes": {name: code for code, name in enumerate(COUNTRY_ZONES.names)},
        "upper_latitudes": dict(zip(COUNTRY_ZONES.names, [*ZONE_EDGES, 90.0])),
        "temperatures": {name: stats_by_zone.get(name) for name in COUNTRY_ZONES.names},
    }
    workspace.outputs.write_document("climate_zones", zone_metadata)
    return dimension


def country_month_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's monthly temperature normals, weighting all days equally."""
    return month_statistics(build_lag_features(load_daily(Workspace(spark, data_dir))))


def country_zone_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the countries in each climate zone and summarize their mean temperatures."""
    return zone_statistics(
        country_climate(load_complete_days(Workspace(spark, data_dir)))
    )
