"""Tests for daily windows closed by the watermark. All readings are synthetic."""

from datetime import date, datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from skyledger.sources.store import Store
from skyledger.streaming.closing import (
    closed_days,
    late_readings,
    premature_readings,
    start_closed_days,
    stream_closed_days,
)
from skyledger.streaming.runner import LandingZone, StreamRunner
from tests.comparing import assert_same_rows, collect_rounded_rows
from tests.tables import make_table, write_test_tables


def reading(row_id, timestamp, temperature=0.0, country="a"):
    event_time = timestamp and datetime.fromisoformat(timestamp)
    return {
        "row_id": row_id,
        "country": country,
        "last_updated": event_time,
        "temperature_celsius": temperature,
    }


@pytest.fixture
def land(spark, tmp_path):
    (folder := tmp_path / "observations").mkdir()
    file_ids = count()

    def write(*rows):
        pq.write_table(
            make_table(spark, "observations", rows).toArrow(), folder / "_arriving"
        )
        (folder / "_arriving").rename(folder / f"{next(file_ids)}.parquet")

    return write


def test_day_closes_exactly_48_hours_after_window_end_and_is_never_updated(
    large_spark, land, tmp_path
):
    data_dir = write_test_tables(
        large_spark,
        tmp_path / "data",
        country_fixes=[{"raw_name": "a", "country": "A"}],
    )

    def process_batch(*rows):
        land(*rows)
        daily_df = stream_closed_days(
            large_spark, data_dir, tmp_path / "outputs", landing_dir=str(tmp_path)
        )
        return collect_rounded_rows(
            daily_df, "country", "obs_date", "readings", "temperature_celsius"
        )

    historical_day = ("A", date(1950, 6, 1), 1, 7)
    boundary_day = ("A", date(2025, 3, 8), 3, 20)
    first_batch = [
        reading(1, "1950-06-01", 7.0),
        reading(2, "2025-03-08", 10.0),
        reading(3, "2025-03-10 23:59:59.999999"),
    ]
    assert process_batch(
        *first_batch, reading(4, "2030-01-01", country=None), reading(5, None)
    ) == [historical_day]
    on_time_rows = [
        reading(6, "2025-03-08 23:59", 25.0, "A"),
        reading(7, "2025-03-08 23:59", 25.0, "A"),
    ]
    assert process_batch(reading(8, "2025-03-11", country="B"), *on_time_rows) == [
        historical_day,
        boundary_day,
    ]
    late_rows = [
        reading(9, "2025-03-08 23:59", 99.0),
        reading(10, "2025-03-01", country="New"),
    ]
    assert process_batch(*late_rows, reading(11, "2025-03-09")) == [
        historical_day,
        boundary_day,
    ]
    late_df = late_readings(Store(large_spark, tmp_path / "outputs")).read()
    assert_same_rows(late_df, make_table(large_spark, "observations", late_rows))


def test_future_dated_reading_does_not_advance_watermark(spark, land, tmp_path):
    data_dir = write_test_tables(spark, tmp_path / "data", country_fixes=[])
    store = Store(spark, tmp_path / "outputs")
    future_reading = reading(2, "2900-01-01")
    for rows in (
        [reading(1, "2020-03-08", 1.0), future_reading],
        [reading(3, "2020-03-08"), reading(4, "2020-03-11")],
    ):
        land(*rows)
        daily_df = stream_closed_days(
            spark, data_dir, store.root, landing_dir=str(tmp_path), max_lead_hours=24
        )
    assert collect_rounded_rows(
        daily_df, "obs_date", "readings", "temperature_celsius"
    ) == [(date(2020, 3, 8), 2, 0.5)]
    assert_same_rows(
        premature_readings(store).read(),
        make_table(spark, "observations", [future_reading]),
    )
    assert late_readings(store).read().isEmpty()


def test_state_store_evicts_closed_days(spark, land, tmp_path):
    store = Store(spark, tmp_path / "outputs")
    state_row_counts = []
    runner = StreamRunner(
        store,
        {"observations": LandingZone(f"{tmp_path}/observations")},
        interval="0 seconds",
    )
    query = start_closed_days(
        runner, make_table(spark, "country_fixes", []), delay_hours=48
    )
    try:
        for rows in (
            [reading(n, "2025-01-01", country=str(n)) for n in range(50)],
            [reading(50, "2025-02-01")],
        ):
            land(*rows)
            query.processAllAvailable()
            state_row_counts.append(query.lastProgress.stateOperators[0].numRowsTotal)
    finally:
        query.stop()
    assert state_row_counts == [50, 1] and closed_days(store).read().count() == 50


def test_empty_input_produces_no_closed_days(spark, tmp_path):
    assert (
        stream_closed_days(
            spark, write_test_tables(spark, tmp_path, observations=[], country_fixes=[])
        ).collect()
        == []
    )
