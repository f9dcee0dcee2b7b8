"""Climatology models that predict temperature from location and time features only."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import metrics
from skyledger.functions.calendar import TIME_CYCLES, time_features
from skyledger.functions.columns import drop_null_rows
from skyledger.models.linear import LinearModel, compute_standardised_moments
from skyledger.models.trees import Examples, TreeModel, boosted_trees, random_forest
from skyledger.operators.ranking import top_ranked
from skyledger.operators.scaling import Scaler
from skyledger.operators.splits import TRAIN_TEST, random_split
from skyledger.session import run_concurrently
from skyledger.sources.schemas import TEMPERATURE
from skyledger.sources.scratch import materialize
from skyledger.sources.sizing import repartition_if_small
from skyledger.sources.workspace import Workspace

CLIMATOLOGY_MODEL = "climatology_forest"
FEATURES = ["latitude", "longitude", *TIME_CYCLES]
TRAIN_YEAR = 2024
MIN_TEST_ROWS = 1_000
NUM_TREES = 100
FOREST_DEPTH = 15


def split_by_year(
    readings: DataFrame, train_year: int = TRAIN_YEAR
) -> tuple[str, DataFrame, DataFrame]:
    """Return the split kind, the training set (``train_year``) and the test set (the following year).

    Falls back to a random split if the test year has fewer than ``MIN_TEST_ROWS`` rows.
    """
    valid_df = drop_null_rows(
        readings, ["latitude", "longitude", "last_updated", TEMPERATURE]
    )
    features_df = valid_df.withColumns(
        {**time_features("last_updated"), "actual": F.col(TEMPERATURE)}
    )
    year = F.year("last_updated")
    if features_df.filter(year == train_year + 1).count() >= MIN_TEST_ROWS:
        split_kind, split_col = "year", F.when(year == train_year, "train").when(
            year == train_year + 1, "test"
        )
    else:
        split_kind, split_col = "random", random_split(["row_id"], TRAIN_TEST)
    train_df, test_df = (
        features_df.filter(split_col == name).select("row_id", *FEATURES, "actual")
        for name in TRAIN_TEST
    )
    return split_kind, train_df, test_df


def rank_models(
    models: Mapping[str, LinearModel | TreeModel], test_df: DataFrame
) -> DataFrame:
    """Score ``test_df`` with all models in a single pass and rank the models by RMSE."""
    for name, model in models.items():
        test_df = model.predict(test_df, name)
    scores = (
        test_df.unpivot(["actual"], list(models), "model_name", "predicted")
        .groupBy("model_name")
        .agg(
            F.count("*").alias("test_rows"), metrics.rmse(), metrics.mae(), metrics.r2()
        )
    )
    return top_ranked(scores, ["rmse", "model_name"], len(models), "model_rank")


def fit_forest(
    workspace: Workspace, examples: Examples, num_trees: int = NUM_TREES
) -> TreeModel:
    """Fit the random forest and save it with its feature importances."""
    forest = TreeModel.fit(random_forest(num_trees, FOREST_DEPTH), examples)
    with workspace.publish_model(CLIMATOLOGY_MODEL) as bundle:
        forest.save(bundle)
    return forest


def load_climatology_forest(workspace: Workspace) -> TreeModel:
    """Load the saved random forest. A self-contained run trains only the forest, not every leaderboard model."""

    def train_forest(spark: SparkSession, data_dir: str) -> TreeModel:
        training_workspace = Workspace(spark, data_dir)
        _, train_df, _ = split_by_year(training_workspace.source("observations"))
        return fit_forest(
            training_workspace, Examples.lay_out(train_df, FEATURES, "actual")
        )

    return TreeModel.load(workspace.saved_model(CLIMATOLOGY_MODEL, train_forest))


def climatology_model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train_year: int = TRAIN_YEAR,
    num_trees: int = NUM_TREES,
) -> DataFrame:
    """Rank five climatology models, trained on one year and tested on the next, and save the random forest."""
    workspace = Workspace(spark, data_dir, output_dir)
    split_kind, train_df, test_df = split_by_year(
        workspace.source("observations"), train_year
    )
    train_df = materialize(train_df)
    scaler = Scaler.fit(train_df, FEATURES)
    examples = Examples.lay_out(train_df, FEATURES, "actual")
    (moments,) = compute_standardised_moments(train_df, scaler, "actual").values()
    trainers = {
        "linear": lambda: LinearModel.from_solution(scaler, moments.ridge(0.0)),
        "ridge": lambda: LinearModel.from_solution(scaler, moments.ridge(1.0)),
        "forest": lambda: fit_forest(workspace, examples, num_trees),
        "boosted_5": lambda: TreeModel.fit(boosted_trees(num_trees, depth=5), examples),
        "boosted_6": lambda: TreeModel.fit(boosted_trees(num_trees, depth=6), examples),
    }
    models = dict(zip(trainers, run_concurrently(spark, *trainers.values())))
    ranked_df = rank_models(models, repartition_if_small(test_df, "row_id")).selectExpr(
        "model_name",
        f"'{split_kind}' AS split_kind",
        f"{moments.rows}L AS train_rows",
        "* EXCEPT (model_name)",
    )
    leaderboard = materialize(ranked_df)
    workspace.outputs.write_csv("climatology_leaderboard", leaderboard)
    return leaderboard
