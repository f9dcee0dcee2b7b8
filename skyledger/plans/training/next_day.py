"""Next-day temperature models using lag features, trained across all countries and tested on the most recent days."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import metrics
from skyledger.functions.calendar import DAY_CYCLES, DAY_PARTS
from skyledger.functions.columns import require_columns
from skyledger.models.linear import LinearModel, compute_standardised_moments
from skyledger.operators.scaling import Scaler
from skyledger.operators.splits import TRAIN_TEST, date_split, ordered_split
from skyledger.operators.timeseries import DAY_KEY
from skyledger.plans.series.countries import GEO_FEATURES, with_country_geo_features
from skyledger.plans.series.daily import (
    GLOBAL_LAG_FEATURES,
    HISTORY_FEATURES,
    build_lag_features,
    load_encoded_features,
    load_daily,
)
from skyledger.plans.training.reports import scores_by_split
from skyledger.sources.schemas import TEMPERATURE
from skyledger.sources.scratch import materialize
from skyledger.sources.store import Version
from skyledger.sources.workspace import Workspace

GLOBAL_LAG_MODEL = "global_lag_model"
LOCATION_LAG_MODEL = "location_lag_model"
LOCATION_LAG_FEATURES = [
    "latitude",
    "longitude",
    *GEO_FEATURES,
    *DAY_PARTS,
    *DAY_CYCLES,
    *HISTORY_FEATURES,
]

_PENALTY_PER_ROW = 1e-3


def fit_next_day_model(df: DataFrame, feature_cols: Sequence[str]) -> LinearModel:
    """Fit a scaler and a ridge regression for temperature on the training split."""
    require_columns(df, [*feature_cols, TEMPERATURE, "split"])
    train_df = df.filter("split = 'train'")
    scaler = Scaler.fit(train_df, feature_cols)
    (moments,) = compute_standardised_moments(train_df, scaler, TEMPERATURE).values()
    return LinearModel.from_solution(
        scaler, moments.ridge(_PENALTY_PER_ROW * max(moments.rows, 1))
    )


def build_location_training_set(daily_df: DataFrame) -> DataFrame:
    """Add lag and geographic features, and assign the most recent 20% of rows to the test split."""
    return ordered_split(
        materialize(with_country_geo_features(build_lag_features(daily_df))),
        ["obs_date", "country"],
        TRAIN_TEST,
    )


def _train(
    bundle: Version, df: DataFrame, feature_cols: Sequence[str], report_by: str
) -> DataFrame:
    """Fit and save the model with test metrics overall and per ``report_by``, and return predictions for all rows."""
    model = fit_next_day_model(df, feature_cols)
    passthrough_cols = dict.fromkeys([*DAY_KEY, report_by, "split"])
    predictions = materialize(
        model.predict(df).selectExpr(
            *passthrough_cols, f"{TEMPERATURE} AS actual", "predicted"
        )
    )
    model.save(bundle)
    bundle.write_document(
        "config", {"features": list(feature_cols), **scores_by_split(predictions)}
    )
    test_errors = (
        predictions.filter("split = 'test'")
        .groupBy(report_by)
        .agg(F.count("*").alias("samples"), metrics.mae())
    )
    bundle.write_table(test_errors, f"test_errors_by_{report_by}")
    return predictions


def train_global_lag_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the next-day model that uses country codes, holding out the last 20% of dates for testing."""
    workspace = Workspace(spark, data_dir, output_dir)
    features_df, country_codes = load_encoded_features(workspace)
    split_df = date_split(materialize(features_df), "obs_date")
    with workspace.publish_model(GLOBAL_LAG_MODEL) as bundle:
        bundle.write_table(country_codes, "country_codes")
        return _train(bundle, split_df, GLOBAL_LAG_FEATURES, report_by="country")


def train_location_lag_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the next-day model that represents locations only by coordinates and climate zone."""
    workspace = Workspace(spark, data_dir, output_dir)
    split_df = build_location_training_set(load_daily(workspace))
    with workspace.publish_model(LOCATION_LAG_MODEL) as bundle:
        return _train(bundle, split_df, LOCATION_LAG_FEATURES, report_by="climate_zone")
