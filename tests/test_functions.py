import math
from datetime import date, datetime
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from skyledger.functions import metrics
from skyledger.functions.calendar import (
    day_features,
    day_name,
    parse_strict_date,
    time_features,
    epoch_to_utc_timestamp,
)
from skyledger.functions.columns import existing_columns, ordered_list, require_columns
from skyledger.functions.geo import (
    COUNTRY_ZONES,
    READING_ZONES,
    haversine_km,
    hemisphere,
)
from skyledger.functions.normal import normal_quantile
from skyledger.functions.text import fold, is_non_ascii, strip, title_case
from skyledger.sources.tables import local_table, nan_to_null
from tests.tables import EDGE_CASE_CONDITIONS, EDGE_CASE_NAMES


def evaluate(spark, expression, values, data_type):
    df = local_table(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_reading_and_country_zones_differ_at_boundaries(spark):
    boundaries = [0.0, 23.5, -35.0, 55.0, 66.5, 90.0, None]
    expected_reading_zones = [
        "Tropical",
        "Subtropical",
        "Temperate",
        "Subarctic",
        "Polar",
        "Polar",
        None,
    ]
    expected_country_zones = [
        "Tropical",
        "Tropical",
        "Subtropical",
        "Temperate",
        "Continental",
        "Polar",
        None,
    ]
    assert (
        evaluate(spark, READING_ZONES.name("x"), boundaries, "double")
        == expected_reading_zones
    )
    assert (
        evaluate(spark, COUNTRY_ZONES.name("x"), boundaries, "double")
        == expected_country_zones
    )


def test_hemisphere_treats_equator_as_northern(spark):
    names = evaluate(spark, hemisphere("x"), [0.0, -0.0, -0.1, None], "double")
    assert names == ["Northern", "Northern", "Southern", None]


def test_haversine_handles_poles_and_antimeridian(spark):
    coords = [
        (0.0, 179.5, 0.0, -179.5),
        (89.5, 0.0, 89.5, 180.0),
        (10.0, 20.0, -10.0, -160.0),
        (95.0, 0.0, 85.0, 180.0),
    ]
    df = local_table(spark, coords, "a double, b double, c double, d double")
    km_per_degree = 6371 * math.pi / 180
    distances = [
        row[0] for row in df.select(haversine_km("a", "b", "c", "d")).collect()
    ]
    assert distances == pytest.approx(
        [km_per_degree, km_per_degree, 180 * km_per_degree, 0], abs=1e-3
    )


def test_text_functions_agree_with_python(spark):
    texts = [*EDGE_CASE_CONDITIONS, *EDGE_CASE_NAMES, "ΩΣ ὡς", "İSTANBUL", "x"]
    assert evaluate(spark, title_case("x"), [*texts, None], "string") == [
        *(text.title() for text in texts),
        None,
    ]
    assert evaluate(spark, strip("x"), texts, "string") == [
        text.strip() for text in texts
    ]
    assert evaluate(spark, fold("x"), texts, "string") == [
        text.strip().lower() for text in texts
    ]
    assert evaluate(spark, is_non_ascii("x"), texts, "string") == [
        not text.isascii() for text in texts
    ]


def test_parse_strict_date_rejects_invalid_and_malformed_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-1-5",
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-05T00:00",
        "0000-01-01",
        "",
        None,
    ]
    parsed = evaluate(spark, parse_strict_date("x"), ["2024-02-29", *invalid], "string")
    assert parsed == [date(2024, 2, 29), *[None] * len(invalid)]


def test_calendar_features_ignore_session_time_zone(large_spark):
    assert evaluate(
        large_spark, epoch_to_utc_timestamp("x"), [-1, 2**62], "bigint"
    ) == [datetime(1969, 12, 31, 23, 59, 59), None]
    assert evaluate(large_spark, day_name("x"), [date(2024, 1, 15)], "date") == [
        "Monday"
    ]
    row = (
        local_table(large_spark, [(date(2024, 12, 30),)], "x date")
        .withColumns(day_features("x"))
        .first()
    )
    assert (row.day_of_week, row.week_of_year, row.day_of_year, row.is_weekend) == (
        0,
        1,
        365,
        0,
    )
    assert (row.day_of_year_sin, row.month_cos) == pytest.approx((0, 1), abs=1e-12)


def test_time_features_use_missing_hour_for_null_timestamp(spark):
    row = (
        local_table(spark, [(None,)], "x timestamp_ntz")
        .withColumns(time_features("x", missing_hour=12))
        .first()
    )
    assert (row.hour, row.hour_cos, row.month, row.month_sin) == (12, -1.0, None, None)


def test_error_metrics_handle_nulls_and_zero_actuals(spark):
    pairs = local_table(
        spark,
        [(0.0, 1.0), (10.0, 7.0), (None, 5.0), (99.0, None)],
        "actual double, predicted double",
    )
    scores = pairs.agg(
        metrics.mae(),
        metrics.rmse(),
        metrics.mape(),
        metrics.r2(),
        metrics.shifted_mape(),
    ).first()
    assert tuple(scores) == pytest.approx((2, math.sqrt(5), 30, 0.8, 5e9), rel=1e-6)
    assert tuple(
        pairs.filter("actual = 0").agg(metrics.mape(), metrics.r2()).first()
    ) == (0, 0)


def test_forecast_summary_aligns_actuals_by_day(spark):
    df = local_table(
        spark,
        [(3, 18.0, 20.0), (1, 20.0, 20.0), (2, 25.0, None)],
        "day int, t double, actual double",
    )
    assert tuple(df.agg(*metrics.forecast_summary("t", "day")).first()) == (
        18,
        25,
        21,
        "cooling",
        2,
        1,
    )
    assert df.agg(ordered_list("actual", "day")).first()[0] == [20, None, 20]


def test_nan_to_null_handles_nested_types(spark):
    nested_df = spark.range(1).select(
        F.expr("array(named_struct('a', array(double('nan'), 1D)), NULL) AS x")
    )
    assert nan_to_null(nested_df).first().asDict(recursive=True) == {
        "x": [{"a": [None, 1.0]}, None]
    }


def test_require_columns_reports_all_missing_columns(spark):
    assert existing_columns(spark.range(1), ["other", "id"]) == ["id"]
    with pytest.raises(ValueError, match="missing columns: humidity, cloud"):
        require_columns(spark.range(1), ["humidity", "id", "cloud"])


def test_normal_quantile_is_accurate_in_extreme_tails(spark):
    probabilities = [
        1e-300,
        1e-15,
        1e-11,
        1e-4,
        0.074,
        0.075,
        0.3,
        0.5,
        0.925,
        0.93,
        1 - 1e-13,
    ]
    expected = [NormalDist().inv_cdf(p) for p in probabilities]
    assert evaluate(
        spark, normal_quantile("x"), probabilities, "double"
    ) == pytest.approx(expected, rel=1e-14)
    assert (
        evaluate(spark, normal_quantile("x"), [0.0, 1.0, None], "double") == [None] * 3
    )
