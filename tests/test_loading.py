"""Test feed file ingestion and the tables it updates. The malformed lines are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException

from skyledger.operators.rules import filter_in_range
from skyledger.plans.preparation.cleaning import clean, engineer, prepare_observations
from skyledger.plans.preparation.loading import (
    READING_KEY,
    import_observations,
    incremental_daily_refresh,
    ingest_feed_files,
    upsert_feed_observations,
)
from skyledger.plans.quality.checks import NORMAL_WEATHER_RANGES, validate_observations
from skyledger.plans.series.countries import merge_monthly_means
from skyledger.plans.series.daily import daily_series
from skyledger.sources.feed import classify_lines, parse_readings
from skyledger.sources.files import HadoopFileSystem
from skyledger.sources.keyed_table import KeyedTable
from skyledger.sources.schemas import SOURCE_COLUMNS
from skyledger.sources.store import Store
from skyledger.sources.tables import local_table
from tests.comparing import assert_same_rows, collect_rows
from tests.tables import make_feed_line, make_table, write_test_tables

NOON = datetime(2025, 1, 1, 12)
STORED_READING = {
    "country": "A",
    "location_name": "a",
    "last_updated": NOON,
    "temperature_celsius": 10.0,
}


def line(file_name="1.csv", day=1, **fields):
    key = {
        "country": "A",
        "location_name": "a",
        "last_updated": f"2025-01-0{day} 12:00",
    }
    return {"file_name": file_name, "raw_line": make_feed_line(**key | fields)}


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a function that makes the named output's next commit fail, simulating an interrupted job."""
    original_write_text = HadoopFileSystem.write_text

    def inject_failure(output_name):
        def failing_write_text(self, path, text):
            if f"/{output_name}/" in path:
                monkeypatch.undo()
                raise InterruptedError
            original_write_text(self, path, text)

        monkeypatch.setattr(HadoopFileSystem, "write_text", failing_write_text)

    return inject_failure


def test_classifies_skipped_valid_and_malformed_lines(spark):
    expected_kinds = {
        "": "skipped",
        ",".join(SOURCE_COLUMNS): "skipped",
        make_feed_line(): "reading",
        make_feed_line(condition_text='"' + 'a ""b"", ' * 5000 + '"'): "reading",
        " ": "damaged",
        make_feed_line()[1:]: "damaged",
        make_feed_line() + ",": "damaged",
        make_feed_line(country='"open'): "damaged",
        make_feed_line(country='"closed"early'): "damaged",
    }
    lines = make_table(
        spark, "feed_lines", [{"raw_line": text} for text in expected_kinds]
    )
    assert (
        dict(classify_lines(lines).select("raw_line", "line_kind").collect())
        == expected_kinds
    )


def test_invalid_fields_become_null_without_dropping_row(spark):
    invalid = {
        "latitude": "NaN",
        "longitude": '"12,5"',
        "wind_kph": "1e3",
        "humidity": "50.0",
        "cloud": 2**31,
        "uv_index": ".5",
    }
    lines = make_table(
        spark,
        "feed_lines",
        [
            line(
                **invalid,
                last_updated="2025-01-01 24:00",
                country='" A, ""B"" "',
                precip_mm="-07",
            )
        ],
    )
    reading = {
        name: value
        for name, value in parse_readings(lines.select("raw_line"))
        .first()
        .asDict()
        .items()
        if value
    }
    assert reading == {"country": ' A, "B" ', "location_name": "a", "precip_mm": -7.0}


def test_csv_ingestion_records_source_file_name(spark, tmp_path):
    (landing_dir := tmp_path / "landing").mkdir()
    (landing_dir / "day.csv").write_bytes(
        "\r\n".join(
            [",".join(SOURCE_COLUMNS), make_feed_line(moon_illumination=7), "junk"]
        ).encode()
    )
    readings = ingest_feed_files(
        spark, tmp_path, tmp_path, landing_dir=str(landing_dir)
    )
    assert collect_rows(readings.select("file_name", "moon_illumination")) == [
        ("day.csv", 7)
    ]
    assert collect_rows(Store(spark, tmp_path).table("quarantined_lines")) == [
        ("day.csv", "junk")
    ]


def test_import_assigns_row_ids_in_file_order_and_does_not_overwrite(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    (csv_dir := tmp_path / "csv").mkdir()
    for name, values in {"a.csv": range(100), "b.csv": range(100, 500)}.items():
        (csv_dir / name).write_text(
            "\n".join(
                [",".join(SOURCE_COLUMNS), *(make_feed_line(cloud=n) for n in values)]
            )
        )
    imported = import_observations(session, tmp_path, csv=str(csv_dir))
    assert [row.cloud for row in imported.orderBy("row_id").collect()] == list(
        range(500)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        import_observations(session, tmp_path, csv=str(csv_dir))


def test_interrupted_upsert_leaves_table_unchanged_and_retry_succeeds(
    spark, tmp_path, stop_before_commit
):
    data_dir = write_test_tables(
        spark, tmp_path / "data", observations=[STORED_READING], feed_lines=[]
    )
    assert (
        upsert_feed_observations(spark, data_dir, tmp_path).first().merge_action
        == "kept"
    )

    lines = [
        line(humidity=1),
        line(humidity=2),
        line(day=2),
        line(country=""),
        {"raw_line": "junk"},
    ]
    write_test_tables(spark, tmp_path / "data", feed_lines=lines)
    stop_before_commit("current_observations")
    with pytest.raises(InterruptedError):
        upsert_feed_observations(spark, data_dir, tmp_path)
    store = Store(spark, tmp_path)
    assert collect_rows(
        KeyedTable(store, "current_observations", READING_KEY).read(),
        "temperature_celsius",
    ) == [(10,)]

    merged = upsert_feed_observations(spark, data_dir, tmp_path)
    result = (
        merged.orderBy("last_updated")
        .select("temperature_celsius", "humidity", "merge_action")
        .collect()
    )
    assert [tuple(row) for row in result] == [
        (None, 2, "updated"),
        (None, None, "inserted"),
    ]
    assert (
        store.table("quarantined_lines").count()
        == store.table("keyless_readings").count()
        == 1
    )
    assert_same_rows(
        upsert_feed_observations(spark, data_dir, tmp_path).drop("merge_action"),
        merged.drop("merge_action"),
    )


def test_daily_refresh_processes_each_file_exactly_once(
    spark, tmp_path, stop_before_commit
):
    def refresh(lines):
        write_test_tables(spark, tmp_path / "data", feed_lines=lines)
        daily_df = incremental_daily_refresh(spark, data_dir, tmp_path).orderBy(
            "obs_date"
        )
        return collect_rows(
            daily_df, "readings", "temperature_celsius", "latitude", "merge_action"
        )

    unchanged = {**STORED_READING, "country": "B"}
    data_dir = write_test_tables(
        spark,
        tmp_path / "data",
        observations=[STORED_READING, unchanged],
        country_fixes=[],
    )
    initial_lines = [line(temperature_celsius=20, latitude=5), line()]
    all_lines = [
        *initial_lines,
        line("2.csv", temperature_celsius=30, latitude=6),
        line("2.csv", day=2),
    ]
    assert refresh(initial_lines) == [(3, 15, 5, "updated")]
    stop_before_commit("refreshed_daily_series")
    with pytest.raises(InterruptedError):
        refresh(all_lines)
    assert refresh(all_lines) == [(4, 20, 5, "updated"), (1, None, None, "inserted")]
    assert refresh(all_lines) == []
    stored = KeyedTable(
        Store(spark, tmp_path), "refreshed_daily_series", ["country", "obs_date"]
    ).read()
    expected = [
        ("A", date(2025, 1, 1), 4),
        ("A", date(2025, 1, 2), 1),
        ("B", date(2025, 1, 1), 1),
    ]
    assert sorted(row[:3] for row in stored.collect()) == expected


def test_preparation_imputes_exact_medians_and_records_statistics(spark, tmp_path):
    readings = [{**STORED_READING, "humidity": value} for value in (1, 1, 2, None)]
    prepared = prepare_observations(
        spark, write_test_tables(spark, tmp_path, observations=readings), tmp_path
    )
    assert dict(prepared.select("row_id", "humidity").collect()) == {0: 1, 2: 2, 3: 1.5}
    expected_stats = {
        "initial_rows": 4,
        "final_rows": 3,
        "columns": 54,
        "numeric_columns": 43,
        "missing_cells": 117,
        "countries": 1,
    }
    assert Store(spark, tmp_path).document("preparation_statistics") == expected_stats


def test_country_fixes_are_not_chained_and_redundant_columns_are_optional(spark):
    fixes = make_table(
        spark,
        "country_fixes",
        [{"raw_name": "A", "country": "B"}, {"raw_name": "B", "country": "C"}],
    )
    cleaned = clean(make_table(spark, "observations", [STORED_READING]), fixes)
    assert (
        engineer(cleaned.drop("wind_mph", "timezone")).first()
        == engineer(cleaned).first()
    )
    assert cleaned.first().country == "B"


def test_union_of_valid_and_quarantined_readings_matches_input(
    spark, awkward_dir, tmp_path
):
    validate_observations(spark, awkward_dir, tmp_path)
    store = Store(spark, tmp_path)
    union_df = store.table("valid_observations").unionByName(
        store.table("quarantined_observations").drop("violations")
    )
    assert_same_rows(
        union_df, spark.read.parquet(f"{awkward_dir}/observations.parquet")
    )


def test_range_filter_ignores_missing_columns(spark):
    readings = make_table(
        spark, "observations", [{"humidity": 100}, {"humidity": 101}, {}]
    )
    assert [
        row.row_id
        for row in filter_in_range(
            readings.select("row_id", "humidity"), NORMAL_WEATHER_RANGES
        ).collect()
    ] == [0]


def test_daily_series_flags_days_with_any_anomalous_reading(spark):
    readings = make_table(
        spark,
        "observations",
        [STORED_READING, STORED_READING, {**STORED_READING, "country": "B"}],
    )
    daily_df = daily_series(readings.selectExpr("*", "row_id = 1 AS is_anomaly"))
    assert sorted(collect_rows(daily_df, "country", "is_anomaly")) == [
        ("A", True),
        ("B", False),
    ]


def test_merge_monthly_means_is_idempotent(spark):
    country_dim = local_table(
        spark, [("A", 5.0), ("B", 9.0)], "country string, temp_mean double"
    )
    daily_df = local_table(
        spark,
        [("A", 1, 2.0), ("A", 2, 8.0)],
        "country string, month int, temperature_celsius double",
    )
    merged = merge_monthly_means(country_dim, daily_df)
    assert sorted(collect_rows(merged)) == [("A", 5, 2, 8, *[5] * 10), ("B", *[9] * 13)]
    assert_same_rows(merge_monthly_means(merged, daily_df), merged)
