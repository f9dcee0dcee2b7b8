"""Tests for profiling, data quality and analysis jobs on seven synthetic readings, with hand-computed results."""

from datetime import date, datetime

import pytest

from skyledger.catalog import find_jobs
from tests.comparing import collect_rounded_rows
from tests.tables import write_test_tables

JOBS = find_jobs()
NEW_YEAR = datetime(2025, 1, 1, 6)
NEXT_DAY = datetime(2025, 1, 2, 6)
JULY = datetime(2025, 7, 1, 6)
COLUMNS = "country location_name latitude longitude last_updated temperature_celsius humidity condition_text".split()
READINGS = [
    ("A", "x", 10.0, 1.0, NEW_YEAR, 10.0, 20, "sunny"),
    ("A", "x", 10.0, 1.0, NEW_YEAR, 10.0, 20, "sunny"),
    ("a", "x", 10.0, 1.0, JULY, 40.0, 80, " SUNNY"),
    ("B", "y", -50.0, 2.0, NEW_YEAR, 20.0, 40, "rain"),
    ("B", "y", -50.0, 2.0, NEXT_DAY, None, 60, None),
    ("C", "z", 23.5, None, None, 0.0, 0, None),
    (None, None, None, None, NEXT_DAY, None, None, None),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a function that runs a job by name, on ``READINGS`` by default. Country 'a' is a misspelling of 'A'."""

    def run_job(name, readings=None, **options):
        tables = {
            "observations": readings
            or [dict(zip(COLUMNS, reading)) for reading in READINGS],
            "country_fixes": [{"raw_name": "a", "country": "A"}],
            "countries": [
                {"country": "A", "iso_code": "AAA", "continent": "North"},
                {"country": "B"},
            ],
        }
        return JOBS[name](
            spark,
            write_test_tables(spark, tmp_path_factory.mktemp("readings"), **tables),
            **options,
        )

    return run_job


def temperatures(*values, **extra_fields):
    return [{"temperature_celsius": float(value), **extra_fields} for value in values]


def test_dataset_overview_breaks_ties_by_name(run):
    sizes = (7, 1, 243, 84.66899, 4, 3)
    date_range = (date(2025, 1, 1), date(2025, 7, 1))
    assert collect_rounded_rows(run("dataset_overview")) == [
        (*sizes, *date_range, 1, 2, 1.5, 1.5, "C", "A")
    ]


def test_missing_values_by_column_and_by_type(run):
    assert collect_rounded_rows(
        run("missing_values_by_column").filter("missing_rank IN (1, 34, 35, 36, 41)")
    ) == [
        ("air_quality_carbon_monoxide", 7, 100, 1),
        ("condition_text", 3, 42.857143, 34),
        ("location_name", 1, 14.285714, 41),
        ("longitude", 2, 28.571429, 35),
        ("temperature_celsius", 2, 28.571429, 36),
    ]
    assert collect_rounded_rows(run("column_type_profile")) == [
        ("bigint", 1, 1, 7, 100),
        ("double", 23, 23, 145, 90.062112),
        ("int", 6, 6, 36, 85.714286),
        ("string", 10, 10, 54, 77.142857),
        ("timestamp_ntz", 1, 1, 1, 14.285714),
    ]


def test_data_sufficiency_per_country(run):
    assert collect_rounded_rows(run("country_data_sufficiency")) == [
        ("A", 2, 1, False, 80.487805),
        ("B", 2, 2, False, 82.926829),
        ("C", 1, 0, False, 87.804878),
        ("a", 1, 1, False, 80.487805),
    ]
    assert collect_rounded_rows(run("country_days_histogram", bins=2)) == [
        (0, 0, 1, 1),
        (1, 1, 2, 3),
    ]
    readings = [
        {"country": str(n), "last_updated": datetime(2025, 1, d + 1)}
        for n in (1, 19, 20, 30)
        for d in range(n)
    ]
    assert collect_rounded_rows(run("data_sufficiency_summary", readings)) == [
        (4, 2, 1, 30, 17.5, 19.5)
    ]


def test_summary_statistics(run):
    summary_df = run("numeric_column_summary").filter(
        "column_name IN ('temperature_celsius', 'cloud')"
    )
    assert collect_rounded_rows(summary_df) == [
        ("cloud", 0, *[None] * 7),
        ("temperature_celsius", 5, 16, 15.165751, 0, 10, 10, 20, 40),
    ]
    assert collect_rounded_rows(
        run("temperature_histogram", bins=4), "bin_from", "records"
    ) == [(0, 1), (10, 2), (20, 1), (30, 1)]


def test_cleaning_normalizes_values_and_reports_before_after_counts(run):
    cleaned_df = run("clean_observations").filter("row_id IN (2, 5)")
    assert collect_rounded_rows(
        cleaned_df, "country", "condition_text", "obs_date"
    ) == [("A", "Sunny", JULY.date()), ("C", None, None)]
    assert collect_rounded_rows(run("cleaning_before_after").drop("column_name")) == [
        (" SUNNY", 1, 0, 2, None),
        ("A", 2, 3, 1, 1),
        ("B", 2, 2, 2, 2),
        ("C", 1, 1, 3, 3),
        ("Rain", 0, 1, None, 2),
        ("Sunny", 0, 3, None, 1),
        ("a", 1, 0, 4, None),
        ("rain", 1, 0, 3, None),
        ("sunny", 2, 0, 1, None),
    ]


def test_country_catalogue_and_multi_country_locations(run):
    expected = [
        ("A", 10, 1, 2, 1),
        ("B", -50, 2, 2, 2),
        ("C", 23.5, None, 1, 3),
        ("a", 10, 1, 1, 4),
    ]
    assert collect_rounded_rows(run("country_catalogue")) == expected
    assert collect_rounded_rows(run("locations_in_many_countries")) == [
        ("x", 2, ["A", "a"])
    ]


def test_deduplication_keeps_first_reading_per_country_and_timestamp(run):
    deduplicated_df = run("dedupe_country_timestamp")
    assert collect_rounded_rows(deduplicated_df, "row_id", "dropped_rows") == [
        (0, 1),
        *((n, 0) for n in range(2, 7)),
    ]


def test_anomaly_filter_has_inclusive_bounds_and_drops_missing_values(run):
    boundary_row = {
        "temperature_celsius": 0.7,
        "humidity": 100,
        "pressure_mb": 998.0,
        "wind_kph": 35.25,
        "precip_mm": 0.0,
    }
    readings = [
        boundary_row | {"uv_index": value}
        for value in (14.7, 14.71, None, float("nan"))
    ]
    assert collect_rounded_rows(run("filter_anomaly_bounds", readings), "row_id") == [
        (0,)
    ]


def test_climate_zone_and_hemisphere_statistics(run):
    assert collect_rounded_rows(run("climate_zone_report").drop("climate_zone")) == [
        (0, 3, 50, 20, 17.320508, 10, 40, 1),
        (1, 1, 16.666667, 0, None, 0, 0, 3),
        (2, 2, 33.333333, 20, None, 20, 20, 2),
        (3, 0, 0, *[None] * 5),
        (4, 0, 0, *[None] * 5),
    ]
    assert collect_rounded_rows(run("hemisphere_comparison")) == [
        ("Northern", 4, 15, 17.320508, 0, 40, 30, 34.641016),
        ("Southern", 2, 20, None, 20, 20, 50, 14.142136),
    ]


def test_seasonal_reports_use_corrected_country_names(run):
    assert collect_rounded_rows(run("monthly_climate_patterns").drop("group_kind")) == [
        *[
            ("North", 1, 2, 10),
            ("North", 7, 1, 40),
            ("Northern", 1, 2, 10),
            ("Northern", 7, 1, 40),
        ],
        *[
            ("Southern", 1, 1, 20),
            ("Temperate", 1, 1, 20),
            ("Tropical", 1, 2, 10),
            ("Tropical", 7, 1, 40),
        ],
    ]
    heatmap_df = run("top_countries_month_heatmap", top=2)
    assert collect_rounded_rows(
        heatmap_df, "country", "records", "month_1", "month_7"
    ) == [("A", 3, 10, 40), ("B", 2, 20, None)]
    assert collect_rounded_rows(run("seasonal_amplitude_ranking")) == [
        ("A", 2, 40, 10, 30, 1),
        ("B", 1, 20, 20, 0, 2),
    ]


def test_hottest_coldest_ranking_requires_100_readings_per_corrected_country(run):
    readings = temperatures(*[0] * 50, country="A") + temperatures(
        *[2] * 50, country="a"
    )
    readings += temperatures(*[1] * 100, country="B") + temperatures(
        *[50] * 99, country="C"
    )
    ranked_df = run("hottest_coldest_countries", readings, top=1).drop("humidity_mean")
    assert collect_rounded_rows(ranked_df) == [
        ("coldest", 1, "B", 100, 1, 0),
        ("hottest", 1, "A", 100, 1, 1.005038),
    ]


def test_spatial_aggregates_by_country_location_and_latitude_band(run):
    expected_countries = [
        ("A", 20, 10, 1, "AAA"),
        ("B", 20, -50, 2, ""),
        ("C", 0, 23.5, None, ""),
    ]
    assert collect_rounded_rows(run("country_spatial_summary")) == expected_countries
    assert collect_rounded_rows(run("location_temperature_means")) == [
        (-50, 2, 20, "y", "B"),
        (10, 1, 20, "x", "A"),
    ]
    boundary_rows = [
        {"latitude": value, "temperature_celsius": value} for value in (0.0, 10.0, 30.0)
    ]
    bands_df = run("latitude_band_temperatures", boundary_rows, bands=3)
    assert collect_rounded_rows(bands_df) == [
        (0, 0, 10, 2, 5),
        (1, 10, 20, 0, None),
        (2, 20, 30, 1, 30),
    ]


def test_value_on_iqr_bound_is_not_an_outlier(run):
    readings = temperatures(-5, *[10] * 5, 15, *[20] * 5, 500, latitude=0.0)
    summary_df = run("outlier_summary", readings).filter("value_count > 0")
    assert collect_rounded_rows(summary_df) == [
        ("temperature_celsius", 13, 1, 7.692308, -5, 35, 1, 7.692308)
    ]
    boxplot_df = run("box_summaries", readings).drop("group_kind")
    assert collect_rounded_rows(boxplot_df) == [
        (region, 13, 10, 15, 20, -5, 20, 1) for region in ("Northern", "Tropical")
    ]


def test_correlations_use_pairwise_complete_rows(run):
    ranked_df = run("temperature_correlations", per_end=1).filter(
        "correlation_rank <= 2 OR feature = 'cloud'"
    )
    assert collect_rounded_rows(ranked_df) == [
        ("cloud", 0, None, None, False),
        ("humidity", 5, 1, 1, True),
        ("temperature_celsius", 5, 1, 2, False),
    ]
    redundant_df = (
        run("redundant_feature_pairs").filter("is_redundant").drop("is_redundant")
    )
    assert collect_rounded_rows(redundant_df) == [
        ("humidity", "temperature_celsius", 5, 1),
        ("latitude", "longitude", 5, -1),
    ]

    wind_ozone_pairs = [(0.0, 0.0), (1.0, 4.0), (2.0, 2.0), (9.0, None)]
    readings = [
        {"wind_kph": wind, "humidity": 5, "air_quality_ozone": ozone}
        for wind, ozone in wind_ozone_pairs
    ]
    correlations_df = (
        run("air_quality_weather_correlation", readings)
        .filter("pair_count > 0")
        .drop("air_column")
    )
    assert collect_rounded_rows(correlations_df) == [
        ("humidity", 3, None, None, None),
        ("wind_kph", 3, 0.5, 1, 1),
    ]


def test_row_level_feature_engineering(run):
    reading = {
        "latitude": -45.0,
        "longitude": 9.0,
        "last_updated": datetime(2025, 12, 31, 6),
        "humidity": 0,
    }
    weather_features = [
        0,
        -45,
        5,
        1013.25,
        9,
        6.2,
        9.3,
        50,
        25,
        15,
        50,
        200,
        15,
        180,
        10,
    ]
    vectors_df = run(
        "default_feature_vectors", [reading, reading | {"longitude": None}]
    )
    assert collect_rounded_rows(vectors_df) == [
        (0, [*weather_features, 0, 1, 0, 1, 1, 0, 45, 0.5, 0, 2])
    ]
    # 18:00 UTC on 2 July 1970, day 183 of the 366-day encoding cycle.
    features_df = run(
        "engineer_features",
        [reading | {"last_updated_epoch": 182 * 86_400 + 18 * 3_600}],
    )
    assert collect_rounded_rows(
        features_df, "month", "hour_sin", "day_year_cos", "latitude_normalized"
    ) == [(7, -1, -1, 0.5)]


def test_missing_values_are_imputed_from_location_history(run):
    rows = [
        ("x", 0, None, None, 10.0),
        ("x", 1, 10.0, "", None),
        ("x", 2, None, None, None),
        ("x", 5, 50.0, "rain", None),
        ("x", 5, None, None, None),
        ("x", 5, -999.0, "fog", None),
        ("x", 9, None, None, None),
        ("y", 2, None, None, 30.0),
        (None, 2, None, None, None),
    ]
    readings = [
        {
            "country": "A",
            "location_name": location,
            "last_updated": datetime(2025, 1, 1, hour),
        }
        | {
            "temperature_celsius": temperature,
            "condition_text": condition,
            "air_quality_ozone": ozone,
        }
        for location, hour, temperature, condition, ozone in rows
    ]
    imputed_df = run("interpolate_missing_values", readings)
    columns = [
        "row_id",
        "temperature_celsius",
        "condition_text",
        "air_quality_ozone",
        "filled_cells",
    ]
    assert collect_rounded_rows(imputed_df, *columns) == [
        (0, 10, "", 10, 2),
        (1, 10, "", 20, 1),
        (2, 20, "", 20, 3),
        (3, 50, "rain", 20, 1),
        (4, 50, "rain", 20, 3),
        (5, -999, "fog", 20, 1),
        (6, -999, "fog", 20, 3),
        (7, None, None, 30, 0),
        (8, None, None, 20, 1),
    ]
