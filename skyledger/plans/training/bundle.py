"""A single Spark ML pipeline from raw readings to temperature predictions, to prevent training-serving skew."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import require_columns
from skyledger.models.stages import (
    MedianImputer,
    CyclicalMonthEncoder,
    PopulationScaler,
    RidgeRegression,
)
from skyledger.operators.splits import assign_contiguous_folds
from skyledger.plans.training.comparisons import FEATURES, MEASURED, RIDGE_PENALTY
from skyledger.sources.feed import parse_readings
from skyledger.sources.schemas import TEMPERATURE
from skyledger.sources.store import Version
from skyledger.sources.workspace import Workspace

BUNDLE = "temperature_bundle"
RAW_INPUTS = ["last_updated", *MEASURED]


def build_pipeline(penalty: float = RIDGE_PENALTY) -> Pipeline:
    """Build a pipeline that derives, median-imputes and standardises ``FEATURES``, then fits a ridge regression."""
    stages = [
        CyclicalMonthEncoder(inputCol="last_updated"),
        MedianImputer(inputCols=FEATURES),
        PopulationScaler(inputCols=FEATURES),
        RidgeRegression(
            inputCols=FEATURES,
            labelCol=TEMPERATURE,
            predictionCol="predicted",
            penalty=penalty,
        ),
    ]
    return Pipeline(stages=stages)


def fit_bundle(
    readings: DataFrame, folds: int, penalties: Sequence[float]
) -> tuple[PipelineModel, dict]:
    """Fit the pipeline on all labelled readings and return it with the selected ``penalty`` and its ``cv_mae``.

    Cross-validation refits every stage without the held-out fold. Folds are contiguous in ``row_id``,
    so a reading and its duplicates usually share a fold. With fewer readings than folds, the first
    penalty is used and ``cv_mae`` is None.
    """
    labelled_df = readings.filter(f"{TEMPERATURE} IS NOT NULL").select(
        "row_id", *RAW_INPUTS, TEMPERATURE
    )
    pipeline = build_pipeline(penalties[0])
    if labelled_df.limit(folds).count() < folds:
        return pipeline.fit(labelled_df), {"penalty": penalties[0], "cv_mae": None}
    cv_model = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(pipeline.getStages()[-1].penalty, penalties)
        .build(),
        evaluator=RegressionEvaluator(
            predictionCol="predicted", labelCol=TEMPERATURE, metricName="mae"
        ),
        numFolds=folds,
        foldCol="fold",
    ).fit(
        assign_contiguous_folds(labelled_df, ["row_id"], folds)
        .withColumn("fold", F.col("fold") - 1)
        .drop("row_id")
    )
    best_mae, best_penalty = min(zip(cv_model.avgMetrics, penalties))
    return cv_model.bestModel, {"penalty": best_penalty, "cv_mae": float(best_mae)}


def score_with_bundle(bundle: Version, readings: DataFrame) -> DataFrame:
    """Add ``predicted`` to batch or streaming readings using the saved pipeline, leaving input columns unchanged."""
    require_columns(readings, bundle.document("metadata")["raw_inputs"])
    scored_df = PipelineModel.load(f"{bundle.path}/pipeline").transform(
        readings.withColumn("_raw", F.struct("*"))
    )
    return scored_df.select("_raw.*", "predicted")


def score_feed_with_bundle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folds: int = 5,
    penalties: Sequence[float] = (RIDGE_PENALTY,),
) -> DataFrame:
    """Cross-validate and save the imputation, scaling and regression pipeline, then reload it to score the feed."""
    workspace = Workspace(spark, data_dir, output_dir)
    model, cv_results = fit_bundle(workspace.source("observations"), folds, penalties)
    with workspace.publish_model(BUNDLE) as bundle:
        model.save(f"{bundle.path}/pipeline")
        bundle.write_document(
            "metadata", {"raw_inputs": RAW_INPUTS, "features": FEATURES, **cv_results}
        )
    scored_df = score_with_bundle(
        workspace.models.latest(BUNDLE), parse_readings(workspace.source("feed_lines"))
    )
    scores = scored_df.selectExpr("line_id", f"{TEMPERATURE} AS actual", "predicted")
    return workspace.save(
        "bundle_scores",
        scores.withColumn("cv_mae", F.lit(cv_results["cv_mae"]).cast("double")),
    )
