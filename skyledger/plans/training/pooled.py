"""A single gradient-boosted tree model for all countries, with country target-encoded by past temperatures.

Trees cannot handle more categories than they have bins, and label encoding by name makes unrelated
countries adjacent. Mean temperature is a single numeric feature that orders any number of countries
by climate and requires no retraining when a country is added.
"""

from dataclasses import dataclass

from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions import metrics
from skyledger.models.series import RidgeSettings
from skyledger.models.trees import Examples, TreeModel, boosted_trees, steady
from skyledger.operators.timeseries import DAY_KEY, country_date_window
from skyledger.plans.series.daily import load_daily
from skyledger.plans.series.single import (
    SHORT_HISTORY_FEATURES,
    build_eligible_features,
)
from skyledger.plans.training.per_country import (
    TEMPERATURE_CHANGE_SQL,
    REGRESSOR_TERMS,
    apply_regressors,
    fit_regressors,
)
from skyledger.sources.schemas import TEMPERATURE
from skyledger.sources.scratch import materialize
from skyledger.sources.store import Version
from skyledger.sources.workspace import Workspace

POOLED_MODEL = "pooled_country_model"
FEATURES = ["country_level", "humidity", "pressure_mb", "wind_kph", "cloud", "uv_index"]
FEATURES += [*SHORT_HISTORY_FEATURES, "day_sin", "day_cos"]


def with_country_level(df: DataFrame) -> DataFrame:
    """Add ``country_level``, the expanding mean temperature of the country's preceding training rows.

    The current and later rows are excluded to prevent target leakage. The first row has no
    history and falls back to ``temp_lag_1``.
    """
    history_window = country_date_window().rowsBetween(Window.unboundedPreceding, -1)
    expanding_mean = F.avg(F.when(F.col("split") == "train", F.col(TEMPERATURE))).over(
        history_window
    )
    return df.withColumn("country_level", F.coalesce(expanding_mean, "temp_lag_1"))


def compute_country_levels(df: DataFrame) -> DataFrame:
    """Compute each country's mean training temperature, used as ``country_level`` after the training period."""
    return (
        df.filter("split = 'train'")
        .groupBy("country")
        .agg(F.avg(TEMPERATURE).alias("country_level"))
    )


@dataclass(frozen=True)
class PooledModel:
    """Gradient-boosted trees on ``FEATURES``, with the target encodings (``levels``) of the training countries.

    The label and the other temperature features are relative to the previous day's temperature, because
    bins over absolute temperatures across all climates would each be wider than a daily change.
    """

    trees: TreeModel
    levels: DataFrame

    @classmethod
    def fit(cls, estimator: GBTRegressor, encoded_df: DataFrame) -> "PooledModel":
        """Fit on the train split of a DataFrame encoded by ``with_country_level``."""
        train_df = encoded_df.filter("split = 'train'")
        labelled_df = train_df.withColumns(
            {
                "row_id": F.xxhash64(*DAY_KEY),
                "change": F.expr(steady(TEMPERATURE_CHANGE_SQL)),
            }
        )
        feature_exprs = [
            steady(term)
            for term in (
                "country_level",
                "country_level - temp_lag_1",
                *REGRESSOR_TERMS,
            )
        ]
        return cls(
            TreeModel.fit(
                estimator, Examples.lay_out(labelled_df, feature_exprs, "change")
            ),
            compute_country_levels(encoded_df),
        )

    def estimate(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``predicted`` to a DataFrame that already contains all ``FEATURES``."""
        return self.trees.predict(encoded_df).withColumn(
            "predicted", F.expr(f"predicted + {steady('temp_lag_1')}")
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``country_level`` and ``predicted`` to rows after the training period.

        For unseen countries, ``country_level`` falls back to ``temp_lag_1``.
        """
        joined_df = df.join(self.levels, "country", "left")
        return self.estimate(
            joined_df.withColumn(
                "country_level", F.coalesce("country_level", "temp_lag_1")
            )
        )

    def save(self, bundle: Version) -> None:
        self.trees.save(bundle)
        bundle.write_document("features", FEATURES)
        bundle.write_table(self.levels, "levels")

    @classmethod
    def load(cls, bundle: Version) -> "PooledModel":
        return cls(TreeModel.load(bundle), bundle.table("levels"))


def compare_with_country_models(predictions_df: DataFrame) -> DataFrame:
    """Compute each country's test MAE for the pooled model, the per-country regressor and the naive baseline."""
    test_df = apply_regressors(
        predictions_df.filter("split = 'test'"),
        fit_regressors(predictions_df, RidgeSettings()),
        "own",
    )
    prediction_cols = {
        "pooled_mae": "predicted",
        "own_mae": "own",
        "naive_mae": "temp_lag_1",
    }
    mae_cols = [
        metrics.mae(column, TEMPERATURE).alias(name)
        for name, column in prediction_cols.items()
    ]
    return test_df.groupBy("country", "train_size").agg(
        F.count("*").alias("test_size"), *mae_cols
    )


def train_pooled_country_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    trees: int = 100,
    depth: int = 6,
    learning_rate: float = 0.1,
) -> DataFrame:
    """Fit and save one tree model for all eligible countries, and compare it with the per-country models.

    Returns each daily row with its prediction and its country's test MAE for both models. If no
    country is eligible, the result is empty and no model is saved.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    encoded_df = materialize(
        with_country_level(build_eligible_features(load_daily(workspace)))
    )
    if encoded_df.isEmpty():
        predictions_df = encoded_df.withColumn("predicted", F.lit(0.0))
    else:
        model = PooledModel.fit(boosted_trees(trees, depth, learning_rate), encoded_df)
        with workspace.publish_model(POOLED_MODEL) as bundle:
            model.save(bundle)
        predictions_df = materialize(model.estimate(encoded_df))
    errors_df = workspace.save(
        "pooled_against_own", compare_with_country_models(predictions_df)
    )
    output_cols = [
        "split",
        f"{TEMPERATURE} AS actual",
        "country_level",
        "predicted",
        "pooled_mae",
        "own_mae",
    ]
    return predictions_df.join(errors_df, "country").selectExpr(*DAY_KEY, *output_cols)
