"""Explicit schemas for the input tables. Schema inference is never used."""

from collections.abc import Mapping

# Column names and types of a raw weather reading, in source order.
SOURCE_TYPES = {
    "country": "string",
    "location_name": "string",
    "latitude": "double",
    "longitude": "double",
    "timezone": "string",
    "last_updated_epoch": "bigint",
    "last_updated": "timestamp_ntz",
    "temperature_celsius": "double",
    "temperature_fahrenheit": "double",
    "condition_text": "string",
    "wind_mph": "double",
    "wind_kph": "double",
    "wind_degree": "int",
    "wind_direction": "string",
    "pressure_mb": "double",
    "pressure_in": "double",
    "precip_mm": "double",
    "precip_in": "double",
    "humidity": "int",
    "cloud": "int",
    "feels_like_celsius": "double",
    "feels_like_fahrenheit": "double",
    "visibility_km": "double",
    "visibility_miles": "double",
    "uv_index": "double",
    "gust_mph": "double",
    "gust_kph": "double",
    "air_quality_carbon_monoxide": "double",
    "air_quality_ozone": "double",
    "air_quality_nitrogen_dioxide": "double",
    "air_quality_sulphur_dioxide": "double",
    "air_quality_pm2_5": "double",
    "air_quality_pm10": "double",
    "air_quality_us_epa_index": "int",
    "air_quality_gb_defra_index": "int",
    "sunrise": "string",
    "sunset": "string",
    "moonrise": "string",
    "moonset": "string",
    "moon_phase": "string",
    "moon_illumination": "int",
}
SOURCE_COLUMNS = list(SOURCE_TYPES)
NUMERIC_COLUMNS = [
    name for name, dtype in SOURCE_TYPES.items() if dtype in ("double", "int", "bigint")
]
AIR_QUALITY_COLUMNS = [
    name for name in SOURCE_COLUMNS if name.startswith("air_quality_")
]
TEMPERATURE = "temperature_celsius"

# Weather fields that a request can supply for a what-if scenario or a day of history.
SCENARIO_FIELDS = [
    "humidity",
    "pressure_mb",
    "wind_kph",
    "cloud",
    "precip_mm",
    "uv_index",
    "visibility_km",
    "air_quality_ozone",
    "air_quality_pm2_5",
]

# Maps each internal measure name to its array field in the external archive's responses.
ARCHIVE_ARRAYS = {
    "temperature_celsius": "temperature_2m_mean",
    "humidity": "relative_humidity_2m_mean",
    "pressure_mb": "surface_pressure_mean",
    "wind_kph": "wind_speed_10m_max",
    "precip_mm": "precipitation_sum",
    "cloud": "cloud_cover_mean",
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


SCENARIO_TYPE = f"struct<{to_ddl(dict.fromkeys(SCENARIO_FIELDS, 'double'))}>"
_ARCHIVE_DAYS = f"struct<dates array<string>, {to_ddl(dict.fromkeys(ARCHIVE_ARRAYS.values(), 'array<double>'))}>"

TABLE_SCHEMAS = {
    "observations": f"row_id bigint, {to_ddl(SOURCE_TYPES)}",
    "feed_lines": "line_id bigint, file_name string, raw_line string",
    "countries": "country string, iso_code string, continent string",
    "country_fixes": "raw_name string, country string",
    "country_aliases": "alias_name string, country string",
    "archive_responses": (
        "response_id bigint, fetched_at timestamp_ntz, latitude double, longitude double, "
        f"http_status int, daily {_ARCHIVE_DAYS}"
    ),
    "forecast_requests": (
        "request_id bigint, received_at timestamp_ntz, latitude double, longitude double, "
        f"country string, start_date string, scenario {SCENARIO_TYPE}, history array<{SCENARIO_TYPE}>"
    ),
    "backtest_requests": (
        "request_id bigint, received_at timestamp_ntz, country string, latitude double, "
        "longitude double, start_date string, end_date string"
    ),
    "issued_forecasts": (
        "forecast_id bigint, issued_at timestamp_ntz, model_name string, country string, "
        "latitude double, longitude double, start_date date, temps array<double>"
    ),
}
