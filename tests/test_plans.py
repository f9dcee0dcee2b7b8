"""Test the jobs' Spark query plans and the command-line interface."""

import re
import shutil

import pytest
from pyspark.sql import functions as F

from skyledger import cli
from skyledger.catalog import find_jobs
from skyledger.operators import joins
from skyledger.operators.dedupe import split_duplicate_candidates
from skyledger.operators.interpolation import interpolate
from skyledger.operators.ranking import with_row_number
from skyledger.operators.timeseries import SlidingWindows
from skyledger.plans.preparation.cleaning import (
    deduplicate_readings,
    normalise_countries,
    normalise_readings,
)
from skyledger.plans.series import windows
from skyledger.plans.series.daily import load_daily
from skyledger.plans.training import hybrid
from skyledger.sources.keyed_table import KeyedTable
from skyledger.sources.store import Store
from skyledger.sources.workspace import Workspace

JOBS = find_jobs()


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def job_physical_plan(spark, name, data_dir):
    return physical_plan(JOBS[name](spark, data_dir))


def test_bounds_filter_is_pushed_down_to_parquet(spark, small_dir):
    assert "PushedFilters: [IsNotNull(temperature_celsius)" in job_physical_plan(
        spark, "filter_anomaly_bounds", small_dir
    )


def test_report_prunes_unused_columns(spark, small_dir):
    plan = job_physical_plan(spark, "climate_zone_report", small_dir)
    assert "ReadSchema: struct<latitude:double,temperature_celsius:double>" in plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("default_feature_vectors", 0),
        ("dedupe_country_timestamp", 1),
        ("zone_weighted_ensemble", 1),
        ("naive_baseline_scores", 2),
    ],
)
def test_jobs_have_expected_shuffle_count(spark, small_dir, name, shuffles):
    assert (
        len(re.findall(r"\bExchange ", job_physical_plan(spark, name, small_dir)))
        == shuffles
    )


def test_reissued_forecasts_are_partially_deduplicated_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        job_physical_plan(spark, "forecast_actual_pairs", small_dir),
    )


def test_title_casing_needs_no_shuffle_or_join(large_spark, small_dir):
    assert not re.search(
        "Exchange|Join",
        physical_plan(
            normalise_readings(Workspace(large_spark, small_dir).source("observations"))
        ),
    )


def test_daily_aggregation_precedes_country_normalisation(large_spark, small_dir):
    below_join = physical_plan(load_daily(Workspace(large_spark, small_dir))).partition(
        "SortMergeJoin"
    )[2]
    last_exchange = below_join.partition("FileScan")[0].rpartition("Exchange")[2]
    assert "partial_sum" in last_exchange and "last_updated" in last_exchange


def test_row_numbering_does_not_reshuffle_sorted_rows(large_spark):
    numbered = with_row_number(
        large_spark.range(5_000).selectExpr("id * 7 % 5000 AS key"),
        [F.desc("key")],
        "place",
    )
    probe_side = physical_plan(numbered).partition("FileScan")[0]
    assert "BroadcastHashJoin" in probe_side and "Exchange" not in probe_side
    assert numbered.where("place = 5000 - key").count() == 5_000


def make_country_fixes(spark, count):
    return spark.range(count).selectExpr(
        "concat('typo ', id) AS raw_name", "'Fixed' AS country"
    )


def make_readings(spark):
    country = "CASE WHEN id % 100 = 0 THEN concat('typo ', id) WHEN id % 7 > 0 THEN concat('land ', id % 50) END"
    return spark.range(20_000).selectExpr("id AS row_id", f"{country} AS country")


def test_large_fix_table_is_broadcast_after_filtering_to_observed_names(spark):
    normalised = normalise_countries(
        make_readings(spark), make_country_fixes(spark, 1_000_000)
    )
    assert (
        not re.search(r"\bExchange ", physical_plan(normalised))
        and normalised.where("country = 'Fixed'").count() == 200
    )


def test_readings_without_a_country_fix_bypass_shuffle(large_spark, monkeypatch):
    shuffled, salted_join = [], joins.salted_join
    monkeypatch.setattr(
        joins,
        "salted_join",
        lambda facts, *args: shuffled.append(facts) or salted_join(facts, *args),
    )
    normalised = normalise_countries(
        make_readings(large_spark), make_country_fixes(large_spark, 50_000)
    )
    assert tuple(
        normalised.selectExpr("count(*)", "count_if(country = 'Fixed')").first()
    ) == (20_000, 200)
    assert [facts.count() for facts in shuffled] == [200]


@pytest.mark.parametrize(
    "name",
    [
        "residual_qq_points",
        "temperature_correlations",
        "air_quality_weather_correlation",
    ],
)
def test_basic_statistics_use_no_python_udfs(spark, small_dir, name):
    plan = job_physical_plan(spark, name, small_dir)
    assert re.search("SQRT", plan) and not re.search("Python|Arrow|Pandas", plan)


def test_cli_passes_options_and_saves_the_result(
    spark, small_dir, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "temperature_histogram",
            "--data-dir",
            small_dir,
            "--output-dir",
            str(tmp_path),
            "--bins",
            "4",
        ]
    )
    assert (
        Store(spark, tmp_path / "results").table("temperature_histogram").count() == 4
    )
    assert "bin_index" in capsys.readouterr().out


def test_cli_help_lists_jobs():
    assert all(
        name in cli.build_parser(JOBS).format_help()
        for name in ("run_training_stages", "stream_feed_ingest")
    )


def test_sliding_windows_require_only_one_sort(spark):
    daily = spark.range(50).selectExpr(
        "string(id % 2) AS country", "date_add('2025-01-01', int(id)) AS obs_date", "id"
    )
    spec = SlidingWindows(["id"], "id", 3, 2)
    assert [
        len(re.findall(r"\bSort ", physical_plan(df)))
        for df in (spec.cut(daily), spec.steps(daily))
    ] == [1, 1]


def test_short_series_interpolation_partitions_by_key_and_sorts_before_adding_columns(
    spark,
):
    time_expr = "TIMESTAMP_NTZ'2025-01-01' + make_dt_interval(int(id)) AS time"
    df = spark.range(300).selectExpr(
        "id",
        "id % 100 AS key",
        time_expr,
        "IF(id div 100 = 1, NULL, double(id)) AS number",
    )
    filled = interpolate(df, ["key"], "time", "id", ["number"], [])
    assert re.search(
        r"Sort \[key.*_time.*\n.*Exchange hashpartitioning\(key", physical_plan(filled)
    )
    assert filled.where("number = id").count() == 300


def test_deduplication_groups_only_candidates_and_handles_hash_collisions(spark):
    # Spark's hash skips nulls, so the first three rows collide by design.
    rows = [
        (3, 1.0, None),
        (1, 1.0, None),
        (2, None, 1.0),
        (4, 0.0, 2.0),
        (5, -0.0, 2.0),
        (6, 7.0, 7.0),
    ]
    readings = spark.createDataFrame(
        rows, "row_id bigint, latitude double, longitude double"
    )
    _, unique_df = split_duplicate_candidates(readings, ["latitude", "longitude"])
    assert [row.row_id for row in unique_df.collect()] == [6]
    assert dict(
        deduplicate_readings(readings).select("row_id", "_copies").collect()
    ) == {1: 2, 2: 1, 4: 2, 6: 1}


def test_rows_unaffected_by_upsert_bypass_shuffle(large_spark, tmp_path, monkeypatch):
    table = KeyedTable(Store(large_spark, tmp_path), "rows", ["id"])
    splits = []
    split_by_keys = joins.split_by_keys
    table.replace(large_spark.range(1_000).selectExpr("id", "0 AS value"))
    table.upsert(large_spark.range(995, 1_005).selectExpr("id", "1 AS value"))
    monkeypatch.setattr(
        joins,
        "split_by_keys",
        lambda *args: splits.extend(split_by_keys(*args)) or splits,
    )
    assert tuple(table.read().selectExpr("count(*)", "sum(value)").first()) == (
        1_005,
        10,
    )
    assert [df.count() for df in splits] == [5, 995]


def test_daily_means_share_one_count_aggregate(spark):
    columns = [
        "string(id % 2) AS country",
        "TIMESTAMP_NTZ'2025-01-01' AS last_updated",
        "id AS a",
        "id * 2 AS b",
    ]
    daily = windows.resample_daily(spark.range(4).selectExpr(*columns))
    assert re.findall(r"partial_(?:avg|count)", physical_plan(daily)) == [
        "partial_count"
    ]
    assert sorted(map(tuple, daily.select("a", "b").collect())) == [(1, 2), (2, 4)]


def test_windowing_stored_daily_series_needs_no_shuffle(spark, small_dir):
    spec = windows.HYBRID_WINDOWS
    daily = spec.split_randomly(
        windows.load_resampled(Workspace(spark, small_dir), spec),
        {"train": 80, "test": 20},
    )
    assert (
        not re.search(r"\bExchange ", physical_plan(spec.steps(daily, ["split"])))
        and daily.count()
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("skyledger")
    ]


def test_evaluation_that_triggers_training_prepares_readings_once(
    spark, small_dir, tmp_path, monkeypatch
):
    calls, prepare = [], windows.prepare
    monkeypatch.setattr(
        windows, "prepare", lambda *args: calls.append(args) or prepare(*args)
    )
    shutil.copy(f"{small_dir}/observations.parquet", tmp_path)
    assert (
        hybrid.evaluate_saved_forecaster(spark, str(tmp_path)).count() == 8
        and len(calls) == 1
    )
