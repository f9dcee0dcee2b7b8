"""Retrain the next-day model on newly ingested readings and promote it only if it clearly outperforms production."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import metrics
from skyledger.functions.columns import EPSILON
from skyledger.models.linear import LinearModel
from skyledger.operators.timeseries import DAY_KEY
from skyledger.plans.preparation.loading import refresh_daily_table
from skyledger.plans.series.daily import DAILY_COLUMNS
from skyledger.plans.training.next_day import (
    LOCATION_LAG_FEATURES,
    LOCATION_LAG_MODEL,
    fit_next_day_model,
    build_location_training_set,
    train_location_lag_model,
)
from skyledger.sources.schemas import TEMPERATURE
from skyledger.sources.workspace import Workspace

PRODUCTION_MODEL = "production_lag_model"
CANDIDATE_MODEL = "candidate_lag_model"
PROMOTION_ERROR_RATIO = 0.8


def verdict(production_mae: float | None, candidate_mae: float | None) -> str:
    """Return the promotion decision. A missing MAE (empty test split) counts as no improvement."""
    if (
        production_mae is None
        or candidate_mae is None
        or not candidate_mae < production_mae - EPSILON
    ):
        return "no_improvement"
    return (
        "promote"
        if candidate_mae < PROMOTION_ERROR_RATIO * production_mae - EPSILON
        else "minor_improvement"
    )


def load_production_model(workspace: Workspace) -> LinearModel:
    """Load the production model, initializing it from the saved location model if none exists."""
    if not workspace.outputs.find(PRODUCTION_MODEL):
        _promote_model(
            workspace,
            LinearModel.load(
                workspace.saved_model(LOCATION_LAG_MODEL, train_location_lag_model)
            ),
        )
    return LinearModel.load(workspace.outputs.latest(PRODUCTION_MODEL))


def _promote_model(workspace: Workspace, model: LinearModel) -> None:
    with workspace.outputs.publish(PRODUCTION_MODEL) as bundle:
        model.save(bundle)


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain the next-day model with the feed's readings and promote it if test MAE drops by more than 20%."""
    workspace = Workspace(spark, data_dir, output_dir)
    production_model = load_production_model(workspace)
    daily_table, _ = refresh_daily_table(workspace)
    features_df = build_location_training_set(daily_table.read().select(*DAILY_COLUMNS))
    models = {
        "production": production_model,
        "candidate": fit_next_day_model(features_df, LOCATION_LAG_FEATURES),
    }
    prediction_cols = [model.prediction().alias(name) for name, model in models.items()]
    predictions_df = features_df.filter("split = 'test'").select(
        *DAY_KEY, F.col(TEMPERATURE).alias("actual"), *prediction_cols
    )

    with workspace.outputs.publish(CANDIDATE_MODEL) as bundle:
        models["candidate"].save(bundle)
        predictions_df = bundle.write_table(predictions_df, "test_predictions")
        maes = (
            predictions_df.agg(
                *[metrics.mae(name).alias(f"{name}_mae") for name in models]
            )
            .first()
            .asDict()
        )
        decision = verdict(**maes)
        bundle.write_document("comparison", {**maes, "verdict": decision})
    if decision == "promote":
        _promote_model(workspace, models["candidate"])
    mae_cols = {name: F.lit(mae).cast("double") for name, mae in maes.items()}
    return predictions_df.withColumns({**mae_cols, "verdict": F.lit(decision)})
