"""Test the pooled tree model trained across all countries."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from skyledger.plans.training.per_country import per_country_models
from skyledger.plans.training.pooled import (
    FEATURES,
    POOLED_MODEL,
    PooledModel,
    train_pooled_country_trees,
    with_country_level,
)
from skyledger.sources.store import Store
from tests.comparing import assert_same_rows, expected_rows
from tests.tables import write_test_tables


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return Store(spark, tmp_path_factory.mktemp("pooled"))


@pytest.fixture(scope="module")
def result(spark, data_dir, store):
    return train_pooled_country_trees(
        spark, data_dir, store.root, trees=8, learning_rate=0.4
    )


@pytest.fixture(scope="module")
def days(spark, data_dir):
    return spark.createDataFrame(expected_rows("series_features", data_dir))


def test_levels_and_errors_match_reference_and_model_beats_naive_baseline(
    spark, data_dir, result, days
):
    pdf = (
        result.toPandas()
        .merge(days.toPandas(), on=["country", "obs_date", "split"])
        .sort_values("obs_date")
    )
    per_country_mae = dict(
        per_country_models(spark, data_dir).select("country", "mae").collect()
    )
    assert len(pdf) == days.where(F.col("country").isin(*per_country_mae)).count()
    for country, series in pdf.groupby("country"):
        levels = (
            series.actual.where(series.split == "train")
            .shift()
            .expanding()
            .mean()
            .fillna(series.temp_lag_1)
        )
        np.testing.assert_allclose(series.country_level, levels, atol=1e-9)
        errors = abs(series.predicted - series.actual)
        np.testing.assert_allclose(
            series.pooled_mae, errors[series.split == "test"].mean()
        )
        np.testing.assert_allclose(series.own_mae, per_country_mae[country])
    test = pdf[pdf.split == "test"]
    assert (
        abs(test.predicted - test.actual).mean()
        < abs(test.temp_lag_1 - test.actual).mean()
    )


def test_country_level_does_not_leak_future_or_test_data(days):
    corrupted = F.expr(
        "IF(obs_date >= '2025-01-01' OR split = 'test', 999, temperature_celsius)"
    )
    before, after = (
        with_country_level(df)
        .where("obs_date <= '2025-01-01'")
        .select("country", "obs_date", "country_level")
        for df in (days, days.withColumn("temperature_celsius", corrupted))
    )
    assert_same_rows(after, before)


def test_saved_model_reproduces_predictions_and_handles_unseen_country(
    store, result, days
):
    bundle = store.latest(POOLED_MODEL)
    columns = ["country", "obs_date", "country_level", "predicted"]
    model = PooledModel.load(bundle)
    expected = result.where("split = 'test'").select(*columns)
    test_df = days.join(expected, columns[:2], "left_semi").select(
        *columns[:2], *FEATURES[1:]
    )
    assert_same_rows(model.predict(test_df).select(*columns), expected)
    unseen = model.predict(
        test_df.limit(1).withColumns({"country": F.lit("New"), "cloud": F.lit(np.inf)})
    ).first()
    assert unseen.country_level == unseen.temp_lag_1 and np.isfinite(unseen.predicted)
    assert bundle.document("features") == FEATURES and len(set(FEATURES)) == 15


def test_returns_no_rows_when_no_country_is_eligible(spark, tmp_path):
    data_dir = write_test_tables(spark, tmp_path, observations=[], country_fixes=[])
    assert train_pooled_country_trees(spark, data_dir).collect() == []
