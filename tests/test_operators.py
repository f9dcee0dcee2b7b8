"""Test the generic operators against NumPy and pandas, with and without broadcast joins."""

from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger.operators.batches import sum_over_partitions
from skyledger.operators.binning import equal_width_bins
from skyledger.operators.correlation import matrix_statistics, pairwise_statistics
from skyledger.operators.dedupe import drop_local_duplicates
from skyledger.operators.interpolation import interpolate
from skyledger.operators.joins import lookup_join, range_join, salted_join, tiled_join
from skyledger.operators.quantiles import column_medians, quantile, value_distribution
from skyledger.operators.ranking import (
    flag_highest,
    build_label_index,
    mean_rank,
    with_row_number,
)
from skyledger.operators.scaling import Scaler
from skyledger.operators.splits import (
    TRAIN_VALIDATION_TEST,
    assign_contiguous_folds,
    seeded_hash,
    ordered_split,
    random_split,
    sample_rows,
)
from skyledger.operators.timeseries import SlidingWindows, fill_gaps
from skyledger.sources.tables import local_table
from tests.comparing import assert_same_rows, collect_rows
from tests.tables import EDGE_CASE_NAMES

SKEWED_KEY = (
    "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 = 0 THEN NULL ELSE id % 50 END AS key"
)
INTERPOLATION_SCHEMA = (
    "id bigint, key string, time timestamp_ntz, number double, text string"
)


def make_series(spark, values_by_country):
    rows = [
        (country, date(2024, 1, 1) + timedelta(day), float(value))
        for country, values in values_by_country.items()
        for day, value in enumerate(values)
        if value is not None
    ]
    return local_table(spark, rows, "country string, obs_date date, value double")


def test_distributed_row_numbers_match_window_function(either_spark):
    df = either_spark.range(3000).selectExpr("id", SKEWED_KEY, "hash(id) % 10 AS score")
    numbered = with_row_number(df, [F.desc("score"), "id"], "place", by=["key"])
    window_expr = (
        "row_number() OVER (PARTITION BY key ORDER BY score DESC, id) AS place"
    )
    assert_same_rows(numbered, df.selectExpr("*", window_expr))


def test_labels_are_indexed_in_code_point_order(either_spark):
    names = local_table(
        either_spark, [(name,) for name in EDGE_CASE_NAMES * 2], "name string"
    )
    assert dict(build_label_index(names, "name", "code").collect()) == {
        name: n for n, name in enumerate(sorted(EDGE_CASE_NAMES))
    }


@pytest.mark.parametrize(
    ("rows", "share", "flagged"),
    [(1000, 0.07, 70), (1001, 0.02, 21), (3, 0.9, 3), (0, 0.5, 0)],
)
def test_flags_exact_top_fraction_despite_ties(large_spark, rows, share, flagged):
    scores = large_spark.range(rows).selectExpr("id", "double(id % 9) AS score")
    flagged_ids = {
        row.id
        for row in flag_highest(scores, "score", "id", share, "flag")
        .where("flag")
        .collect()
    }
    assert flagged_ids == set(
        sorted(range(rows), key=lambda n: (-(n % 9), n))[:flagged]
    )


def test_ties_share_their_mean_rank(spark):
    df = local_table(spark, [(9.0,), (5.0,), (5.0,), (None,), (1.0,)], "x double")
    assert dict(df.select("x", mean_rank("x")).collect()) == {
        9: 1,
        5: 2.5,
        1: 4,
        None: None,
    }


def test_quantiles_are_exact(either_spark):
    rng = np.random.default_rng(1)
    groups = {
        "smooth": rng.normal(size=2001),
        "ties": rng.poisson(0.5, 900) * 1.0,
        "one": [3.0],
        "four": [1.0, 2, 4, 9],
    }
    df = local_table(
        either_spark,
        [(g, v) for g, values in groups.items() for v in [*values, None]],
        "g string, v double",
    )
    probabilities = [0.0, 0.25, 0.5, 0.95, 1.0]
    for group, *actual in (
        value_distribution(df, "v", ["g"])
        .groupBy("g")
        .agg(*map(quantile, probabilities))
        .collect()
    ):
        assert actual == pytest.approx(
            np.quantile(groups.pop(group), probabilities), abs=1e-12
        )
    assert not groups


def test_all_null_column_has_no_median(spark):
    df = spark.range(4).selectExpr("id", "double(NULL) AS none")
    assert column_medians(df, ["id", "none"]) == {"id": 1.5, "none": None}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(large_spark, how):
    facts = large_spark.range(3000).selectExpr(SKEWED_KEY, "id")
    dimension = large_spark.range(45).selectExpr("id % 40 AS key", "id AS label")
    salted = salted_join(facts, dimension, ["key"], "id", how, rows_per_salt=50)
    assert_same_rows(salted, facts.join(dimension, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(large_spark):
    facts = large_spark.range(8000).selectExpr("IF(id % 10 = 0, id, 0) AS key", "id")
    joined = salted_join(
        facts,
        large_spark.range(10).toDF("key"),
        ["key"],
        "id",
        "inner",
        rows_per_salt=50,
    )
    partition_sizes = Counter(
        row[0] for row in joined.select(F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 0.4 * partition_sizes.total()


def test_tiled_join_balances_two_sided_skew_and_matches_plain_join(large_spark):
    left, right = (
        large_spark.range(600).selectExpr(SKEWED_KEY, f"id AS {name}") for name in "ab"
    )
    joined = tiled_join(left, right, ["key"], ("a", "b"), rows_per_tile=20)
    partition_sizes = Counter(
        row[0] for row in joined.select(F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 0.4 * partition_sizes.total()
    assert_same_rows(joined, left.join(right, "key"))


def test_lookup_join_broadcasts_only_small_dimensions(spark):
    def analyzed_plan(size):
        joined = lookup_join(
            spark.range(9).selectExpr("id AS key", "id"),
            spark.range(size).toDF("key"),
            ["key"],
            "id",
        )
        return joined._jdf.queryExecution().analyzed().toString()

    assert "_salt" not in analyzed_plan(100)
    assert "_salt" in analyzed_plan(10**9)


def test_range_join_finds_every_point_in_every_interval(either_spark):
    spans = [
        (0, 0, -40, 70),
        (1, 0, 31, 32),
        (2, 1, 5, 4),
        (3, 1, -(10**12), 10**12),
        (4, 2, 500, 600),
        (5, 9, 0, 9),
    ]
    intervals = local_table(
        either_spark, spans, "span int, key bigint, low bigint, high bigint"
    )
    points = either_spark.range(-150, 300).selectExpr(
        "pmod(id, 3) AS key", "floor(id / 3) AS at"
    )
    expected = intervals.join(points, "key").where("at BETWEEN low AND high")
    assert_same_rows(
        range_join(intervals, points, ["key"], "span", ("low", "high"), "at"), expected
    )


def test_random_splits_and_samples_are_independent_of_partitioning_and_row_order(spark):
    def split_and_sample(df):
        splits = df.select(
            "id", random_split(["id"], TRAIN_VALIDATION_TEST).alias("split")
        )
        return dict(splits.collect()), set(sample_rows(df, ["id"], 100).collect())

    splits, sample = split_and_sample(spark.range(10_000))
    assert (splits, sample) == split_and_sample(
        spark.range(9_999, -1, -1).repartition(7)
    )
    assert len(sample) == 100
    percentages = {name: n / 100 for name, n in Counter(splits.values()).items()}
    assert percentages == pytest.approx(TRAIN_VALIDATION_TEST, abs=1.5)


def test_local_deduplication_drops_duplicates_within_each_partition(spark):
    deduped = drop_local_duplicates(
        spark.range(1000, numPartitions=2).selectExpr("greatest(id, 997) AS key"), "key"
    )
    assert sorted(row.key for row in deduped.collect()) == [997, 997, 998, 999]


@pytest.mark.parametrize("rows", [0, 7, 50_000])
def test_sample_selects_rows_with_lowest_hashes(spark, rows):
    population = spark.range(rows)
    assert (
        sample_rows(population, ["id"], 10).collect()
        == population.orderBy(seeded_hash(["id"])).limit(10).collect()
    )


def test_ordered_splits_and_folds_have_exact_sizes(either_spark):
    df = either_spark.range(23).selectExpr("id * id AS key")
    splits = [
        row.split
        for row in ordered_split(df, ["key"], TRAIN_VALIDATION_TEST)
        .orderBy("key")
        .collect()
    ]
    assert splits == ["train"] * 16 + ["validation"] * 3 + ["test"] * 4
    folds = [
        row.fold
        for row in assign_contiguous_folds(df, ["key"], 5).orderBy("key").collect()
    ]
    assert folds == [1] * 5 + [2] * 5 + [3] * 5 + [4] * 4 + [5] * 4
    assert [
        row.fold
        for row in assign_contiguous_folds(df.where("key < 2"), ["key"], 5)
        .orderBy("key")
        .collect()
    ] == [1, 2]


def test_scaler_applies_frequency_weights_and_uses_unit_scale_for_constants(spark):
    df = spark.range(20).selectExpr(
        "1e9 + id * id AS large", "0.1D AS constant", "id % 4 AS repeats"
    )
    values = np.repeat(1e9 + np.arange(20) ** 2, np.arange(20) % 4)
    scaler = Scaler.fit(df, ["large", "constant"], repeats="repeats")
    assert scaler.fitted_rows == len(values)
    assert [*scaler.center, *scaler.scale] == pytest.approx(
        [values.mean(), 0.1, values.std(), 1], rel=1e-9
    )
    assert Scaler.fit(df.limit(0), ["large"]) == Scaler(["large"], [None], [None], 0)


def test_gaps_are_filled_only_up_to_the_limit(spark):
    filled = fill_gaps(
        make_series(
            spark, {"A": [1, 2, None, None, None, None, 12, None, 0], "B": [None, 5]}
        ),
        limit=2,
    )
    added = collect_rows(
        filled.where("is_filled").selectExpr("country", "day(obs_date)", "value")
    )
    assert sorted(added) == [("A", 3, 4), ("A", 4, 6), ("A", 8, 6)]
    assert filled.count() == 8


def test_windows_span_gaps_but_not_countries(spark):
    spec = SlidingWindows(["value"], "value", input_days=2, target_days=1)
    windows = (
        spec.cut(make_series(spark, {"A": [1, None, 2, 3, 4], "B": [5, 6]}))
        .orderBy("window_start")
        .collect()
    )
    assert [(row.inputs, row.targets) for row in windows] == [
        ([[1], [2]], [3]),
        ([[2], [3]], [4]),
    ]
    with pytest.raises(ValueError, match="missing columns: wind"):
        SlidingWindows(["value", "wind"], "value", 2, 1).cut(make_series(spark, {}))


def test_arrow_windows_match_native_spark_windows(spark):
    spec = SlidingWindows(["value", "twice"], "value", input_days=5, target_days=2)
    daily = make_series(
        spark, {"A": range(2500), "B": [7, 8], "C": range(7), "D": range(1030)}
    )
    daily = daily.withColumn("twice", 2 * F.col("value"))
    expected = spec.cut(daily)
    columns = expected.columns
    steps = spec.steps(daily)
    assembled = steps.mapInArrow(
        lambda batches: (w.select(columns) for w in spec.assemble(batches)),
        expected.schema,
    )
    assert_same_rows(assembled, expected)


def test_interpolation_spans_all_null_partitions(large_spark):
    pdf = pd.DataFrame(
        {"id": range(900), "key": ["a"] * 20 + ["hot"] * 850 + ["z"] * 30}
    )
    pdf["time"] = pd.Timestamp("2025-03-01") + pd.to_timedelta(pdf.id**2, "min")
    pdf["number"] = np.sin(pdf.id).where(pdf.id.isin([5, 40, 41, 800, 850]))
    pdf["text"] = pdf.id.astype(str).where(pdf.id % 400 == 100, None)
    df = local_table(
        large_spark,
        pdf.astype(object).where(pdf.notna(), None).to_numpy(),
        INTERPOLATION_SCHEMA,
    )
    actual = (
        interpolate(df, ["key"], "time", "id", ["number"], ["text"])
        .orderBy("id")
        .toPandas()
    )

    by_key = pdf.set_index("time").groupby("key")
    expected = by_key.number.transform(
        lambda values: values.interpolate("time", limit_direction="both")
    )
    np.testing.assert_allclose(actual.number, expected)
    assert (
        actual.text.tolist()
        == [None] * 20 + ["100"] * 480 + ["500"] * 370 + [None] * 30
    )


@pytest.mark.parametrize(
    "way", ["split_randomly", "split_in_order", "split_each_series"]
)
def test_window_scaler_matches_statistics_of_materialised_training_windows(spark, way):
    spec = SlidingWindows(["value"], "value", input_days=4, target_days=2)
    daily = make_series(
        spark, {"A": np.arange(30) ** 2, "B": [7, 8], "C": -np.arange(20)}
    )
    split_df = getattr(spec, way)(daily, TRAIN_VALIDATION_TEST)
    windows = spec.cut(split_df, ["split"]).collect()
    train = np.array([window.inputs for window in windows if window.split == "train"])
    scaler = spec.fit_scaler(split_df)
    assert len(windows) == split_df.where("split IS NOT NULL").count() == 40
    assert (scaler.center[0], scaler.scale[0]) == pytest.approx(
        (train.mean(), train.std())
    )


def test_binning_handles_constant_and_empty_input(spark):
    constant_df = spark.range(3).selectExpr("2D AS x")
    assert sorted(collect_rows(equal_width_bins(constant_df, "x", 2))) == [
        (0, 1.5, 2, 0),
        (1, 2, 2.5, 3),
    ]
    assert sorted(
        collect_rows(equal_width_bins(constant_df, "x", 2, upper_edge_inside=True))
    ) == [
        (0, 2, 2, 3),
        (1, 2, 2, 0),
    ]
    assert equal_width_bins(constant_df.limit(0), "x", 2).collect() == []


@pytest.mark.parametrize("statistics", [pairwise_statistics, matrix_statistics])
def test_statistics_use_pairwise_complete_rows(spark, statistics):
    rng = np.random.default_rng(2)
    noise = rng.normal(size=600)
    pdf = pd.DataFrame(
        {
            "epoch": 1.7e9 + noise,
            "echo": 3 * noise + rng.normal(size=600),
            "none": np.nan,
        }
    )
    pdf["step"] = np.where(noise > 0, 0.1, 0.7)
    pdf["warm"] = pdf.echo.where(noise > 0)
    df = spark.createDataFrame(pdf).repartition(5)
    actual = {
        (row.x, row.y): row
        for row in statistics(df, list(combinations(pdf, 2))).collect()
    }

    assert len(actual) == 10
    for x, y in [("epoch", "echo"), ("epoch", "warm"), ("echo", "step")]:
        pairs = pdf[[x, y]].dropna()
        slope = pairs[x].cov(pairs[y]) / pairs[x].var()
        expected = (
            len(pairs),
            pairs[x].corr(pairs[y]),
            slope,
            pairs[y].mean() - slope * pairs[x].mean(),
        )
        assert actual[x, y][2:] == pytest.approx(expected, rel=1e-6)
    assert actual["step", "warm"][2:] == ((noise > 0).sum(), None, None, None)
    assert actual["echo", "none"][2:] == (0, None, None, None)


@pytest.mark.parametrize("rows", [0, 1_000])
def test_empty_partitions_send_no_arrays_to_the_driver(spark, monkeypatch, rows):
    numbers = spark.range(rows, numPartitions=3)
    df_class, collected = type(numbers), []
    repartition = df_class.repartition
    collect = df_class.collect

    def recording_collect(df):
        collected.extend(collect(df))
        return collected

    def count_last_digits(batches):
        return (
            np.bincount(batch["id"].to_numpy() % 10, minlength=10) for batch in batches
        )

    monkeypatch.setattr(
        df_class, "repartition", lambda df, _, *keys: repartition(df, 12, *keys)
    )
    monkeypatch.setattr(df_class, "collect", recording_collect)
    assert (
        sum_over_partitions(numbers, count_last_digits, [10]).tolist()
        == [rows / 10] * 10
    )
    assert len(collected) <= min(rows, 3)
