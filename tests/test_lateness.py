"""Test watermark delay profiling and restatement of closed days. All readings are synthetic."""

from datetime import date, datetime, timedelta

import pytest

from skyledger.plans.series.daily import DAILY_COLUMNS, daily_country_series
from skyledger.sources.store import MissingOutputError
from skyledger.streaming.closing import stream_closed_days
from skyledger.streaming.lateness import closing_delay_profile, restate_closed_days
from tests.comparing import assert_same_rows, collect_rounded_rows
from tests.tables import write_test_tables

DAY_KEY = ["country", "obs_date"]


@pytest.fixture(scope="module")
def readings_dir(spark, tmp_path_factory):
    """Write two batches: the first ends exactly 24 hours after January 1 ends; the second has late data for that day."""
    first_batch = [("A", 1, 10.0), ("A", 2, None), ("A", 25, 1.0), ("B", 48, 2.0)]
    second_batch = [("a", 3, 20.0), ("B", 4, 5.0), ("A", 26, 3.0), ("A", 80, 0.0)]
    rows = [
        {
            "country": name,
            "last_updated": datetime(2025, 1, 1) + timedelta(hours=hours),
            "temperature_celsius": value,
        }
        for name, hours, value in first_batch + second_batch
    ]
    fixes = [{"raw_name": "a", "country": "A"}]
    return write_test_tables(
        spark, tmp_path_factory.mktemp("late"), observations=rows, country_fixes=fixes
    )


def test_longer_delay_reduces_late_readings_but_keeps_more_days_open(
    large_spark, readings_dir
):
    profile = closing_delay_profile(
        large_spark, readings_dir, delays=[25, 0, 24, 24], deliveries=2
    )
    assert collect_rounded_rows(profile) == [
        (0, 3, 37.5, 1, 2, 1, 1),
        (24, 2, 25, 1, 1, 1, 2),
        (25, 0, 0, 3, 0, 0, 2),
    ]


def test_stream_output_with_restatements_matches_batch_series(
    spark, readings_dir, tmp_path
):
    with pytest.raises(MissingOutputError):
        restate_closed_days(spark, readings_dir, tmp_path)
    published = stream_closed_days(
        spark, readings_dir, tmp_path, delay_hours=24, deliveries=2
    )
    restated = restate_closed_days(spark, readings_dir, tmp_path)
    jan_1 = date(2025, 1, 1)
    result = collect_rounded_rows(
        restated,
        *DAY_KEY,
        "late_readings",
        "was_published",
        "temperature_celsius",
        "temperature_shift"
    )
    assert result == [("A", jan_1, 1, True, 15, 5), ("B", jan_1, 1, False, 5, None)]
    corrected = published.join(restated, DAY_KEY, "left_anti").union(
        restated.select(*DAILY_COLUMNS)
    )
    assert_same_rows(
        corrected,
        daily_country_series(spark, readings_dir).filter("obs_date < '2025-01-03'"),
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    data_dir = write_test_tables(spark, tmp_path, observations=[], country_fixes=[])
    assert (
        closing_delay_profile(spark, data_dir).collect()
        == restate_closed_days(spark, data_dir).collect()
        == []
    )
