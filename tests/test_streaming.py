"""Tests for streaming jobs on synthetic input files, including failures between writing and committing a batch."""

import os
from datetime import date, datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skyledger.plans.series.daily import daily_country_series
from skyledger.sources.keyed_table import KeyedTable
from skyledger.sources.store import Store
from skyledger.streaming.monitor import stream_forecast_monitor
from skyledger.streaming.readings import stream_feed_ingest
from skyledger.streaming.runner import (
    LandingZone,
    SourceChangedError,
    StreamRunner,
    await_queries,
)
from skyledger.streaming.series import stream_daily_series, stream_recent_history
from tests.comparing import assert_same_rows, collect_rows
from tests.tables import make_feed_line, make_table, write_test_tables

DAY_ONE = datetime(2025, 1, 1)


def reading(day, temperature, **extra_fields):
    return {
        "country": "a",
        "last_updated": DAY_ONE + timedelta(day - 1),
        "temperature_celsius": temperature,
        **extra_fields,
    }


def forecast(forecast_id, temps):
    return {
        "forecast_id": forecast_id,
        "model_name": "m",
        "country": "A",
        "start_date": DAY_ONE.date(),
        "temps": temps,
    }


@pytest.fixture
def deliver(spark, tmp_path):
    """Write one file per table to the landing zone, run the job on all available data, and return its result."""
    data_dir = write_test_tables(
        spark, tmp_path / "data", country_fixes=[{"raw_name": "a", "country": "A"}]
    )
    file_ids = count()

    def run(job, **tables):
        for table, rows in tables.items():
            (table_dir := tmp_path / "landing" / table).mkdir(
                parents=True, exist_ok=True
            )
            pq.write_table(
                make_table(spark, table, rows).toArrow(),
                table_dir / f"{next(file_ids)}.parquet",
            )
        return job(
            spark, data_dir, tmp_path / "outputs", landing_dir=str(tmp_path / "landing")
        )

    return run


@pytest.fixture
def deliver_and_stop(deliver, monkeypatch):
    """Like ``deliver``, but fail the stream right after its first upsert and then restart it."""
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise RuntimeError("stopped")

    def run(job, **tables):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(KeyedTable, "upsert", upsert_then_fail)
            deliver(job, **tables)
        return deliver(job)

    return run


def test_redelivered_readings_are_deduplicated_across_restarts(
    spark, deliver, tmp_path
):
    deliver(
        stream_feed_ingest,
        feed_lines=[
            {"raw_line": make_feed_line(uv_index="1.50")},
            {"raw_line": "junk"},
        ],
    )
    second_batch = [
        make_feed_line(uv_index='"1.5"'),
        make_feed_line(uv_index="1.6"),
        make_feed_line(gust_mph="1.5"),
        "junk",
    ]
    readings_df = deliver(
        stream_feed_ingest, feed_lines=[{"raw_line": line} for line in second_batch]
    )
    assert sorted(row.uv_index or 0 for row in readings_df.collect()) == [0, 1.5, 1.6]
    assert (
        spark.read.parquet(str(tmp_path / "outputs" / "streamed_quarantine")).count()
        == 2
    )


def test_late_reading_updates_daily_aggregate_exactly_once(deliver, deliver_and_stop):
    deliver(
        stream_daily_series,
        observations=[
            reading(1, 10.0, row_id=5, latitude=50.0),
            reading(400, 0.0, row_id=6),
        ],
    )
    daily_df = deliver_and_stop(
        stream_daily_series, observations=[reading(1, 20.0, row_id=2, latitude=51.0)]
    )
    result_df = daily_df.orderBy("obs_date").select(
        "country", "readings", "temperature_celsius", "latitude"
    )
    assert collect_rows(result_df) == [("A", 2, 15, 51), ("A", 1, 0, None)]


def test_recent_history_window_slides_and_batch_replay_is_idempotent(
    deliver, deliver_and_stop
):
    initial_readings = [reading(day, float(day)) for day in range(1, 31)]
    assert (
        deliver(stream_recent_history, observations=initial_readings)
        .first()
        .is_complete
    )
    new_readings = [reading(32, 32.0), reading(3, 5.0), reading(2, 99.0)]
    (row,) = deliver_and_stop(
        stream_recent_history, observations=new_readings
    ).collect()
    assert tuple(row) == (
        "A",
        date(2025, 2, 1),
        [4, *range(4, 31), None, 32],
        29,
        False,
    )


def test_monitor_retracts_stale_errors_on_reissued_forecast_or_late_reading(
    deliver, deliver_and_stop
):
    def collect_biases(errors_df):
        return {row.target_date.day: row.bias for row in errors_df.collect()}

    assert (
        collect_biases(
            deliver(
                stream_forecast_monitor,
                issued_forecasts=[forecast(5, [11.0, 12.0])],
                observations=[],
            )
        )
        == {}
    )
    assert collect_biases(
        deliver(
            stream_forecast_monitor, observations=[reading(1, 10.0), reading(2, 10.0)]
        )
    ) == {1: 1, 2: 2}
    updates = {
        "issued_forecasts": [forecast(7, [20.0])],
        "observations": [reading(1, 20.0)],
    }
    assert collect_biases(deliver_and_stop(stream_forecast_monitor, **updates)) == {
        1: 5
    }
    assert collect_biases(
        deliver(stream_forecast_monitor, issued_forecasts=[forecast(6, [0.0, 0.0])])
    ) == {1: 5}


def test_table_replay_is_idempotent(spark, tmp_path):
    data_dir = write_test_tables(
        spark, tmp_path / "data", observations=[reading(1, 1.0)] * 9, country_fixes=[]
    )
    assert [
        stream_daily_series(spark, data_dir, tmp_path).first().readings
        for _ in range(2)
    ] == [9, 9]


def test_replay_processes_new_files_incrementally_without_copying(spark, tmp_path):
    data_dir = write_test_tables(spark, tmp_path / "data", country_fixes=[])
    output_dir = tmp_path / "outputs"
    (table_dir := tmp_path / "data" / "observations.parquet").mkdir()
    for file_ids in ([0, 1, 2], [3]):
        for n in file_ids:
            rows = [
                reading(1, float(n), row_id=n),
                reading(40 * n + 2, 5.0, row_id=10 + n),
            ]
            pq.write_table(
                make_table(spark, "observations", rows).toArrow(),
                table_dir / f"{n}.parquet",
            )
        assert_same_rows(
            stream_daily_series(spark, data_dir, output_dir),
            daily_country_series(spark, data_dir),
        )
    assert len(list(output_dir.glob("progress/*/commits/[0-9]*"))) == 4
    assert not list(output_dir.glob("daily_observations/*/rows"))


def test_replay_rejects_overwritten_source(spark, tmp_path):
    data_dir = write_test_tables(
        spark, tmp_path / "data", observations=[reading(1, 1.0)], country_fixes=[]
    )
    stream_daily_series(spark, data_dir, tmp_path)
    write_test_tables(spark, tmp_path / "data", observations=[reading(1, 1.0)] * 2)
    with pytest.raises(SourceChangedError, match="new output folder"):
        stream_daily_series(spark, data_dir, tmp_path)


def test_file_with_old_modification_time_is_ingested(spark, deliver, tmp_path):
    deliver(stream_daily_series, observations=[reading(1, 10.0)])
    old_file = tmp_path / "landing" / "observations" / "old.parquet"
    pq.write_table(
        make_table(spark, "observations", [reading(1, 20.0)]).toArrow(), old_file
    )
    os.utime(old_file, (0, 0))
    assert deliver(stream_daily_series).first().readings == 2


def test_query_failure_stops_other_active_queries(spark, tmp_path):
    (landing_dir := tmp_path / "observations").mkdir()
    write_test_tables(spark, landing_dir, observations=[reading(1, 10.0)])
    runner = StreamRunner(
        Store(spark, tmp_path / "outputs"),
        {"observations": LandingZone(str(landing_dir))},
        interval="1 second",
    )
    stream_df = runner.read("observations").select("row_id")
    queries = [
        runner.append("sound", stream_df),
        runner.append("failing", stream_df.filter("assert_true(row_id < 0) IS NULL")),
    ]
    with pytest.raises(StreamingQueryException):
        await_queries(queries)
    assert not any(query.isActive for query in queries)
