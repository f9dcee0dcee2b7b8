"""Ensembles of the issued forecasts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import metrics
from skyledger.functions.columns import drop_null_rows
from skyledger.functions.geo import READING_ZONES
from skyledger.operators.ranking import top_ranked
from skyledger.plans.evaluation.pairs import load_pairs, load_scored_pairs
from skyledger.plans.series.windows import FORECAST_DAYS
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import read_table
from skyledger.sources.workspace import Workspace

FORECAST_DAY_KEY = ["country", "start_date", "horizon"]

# Weight of the boosted model in the two-model blend; all other zones default to 0.5.
BOOSTED_WEIGHT_BY_ZONE = {"Tropical": 0.6, "Temperate": 0.4, "Polar": 0.6}

# Interval half-width, in degrees, when only one model has a forecast.
SINGLE_MODEL_MARGIN = 2.0

FIXED_WEIGHTS = {"forest": 0.5, "boosted": 0.35, "ridge": 0.15}


def zone_weight_sql() -> str:
    """Return SQL for the first model's weight in a two-model blend, based on ``climate_zone``."""
    when_clauses = " ".join(
        f"WHEN '{zone}' THEN {weight}D"
        for zone, weight in BOOSTED_WEIGHT_BY_ZONE.items()
    )
    return f"CASE climate_zone {when_clauses} ELSE 0.5D END"


def _interval_bounds_sql(margin: str) -> list[str]:
    return [
        f"ensemble - {margin} AS lower_bound",
        f"ensemble + {margin} AS upper_bound",
    ]


def blend_by_zone(forecasts: DataFrame) -> DataFrame:
    """Blend the boosted and transformer forecasts by zone, using half their difference as the interval margin."""

    def latest_run(model: str) -> Column:
        run_struct = f"struct(latitude, slice(temps, 1, {FORECAST_DAYS}) AS temps)"
        return F.expr(
            f"max_by({run_struct}, IF(model_name = '{model}', forecast_id, NULL)) AS {model}_run"
        )

    return (
        forecasts.filter(
            "country IS NOT NULL AND model_name IN ('boosted', 'transformer')"
        )
        .groupBy("country", "start_date")
        .agg(latest_run("boosted"), latest_run("transformer"))
        .withColumn(
            "climate_zone",
            READING_ZONES.name(
                "coalesce(boosted_run.latitude, transformer_run.latitude)"
            ),
        )
        .withColumn("horizon", F.expr(f"explode(sequence(1, {FORECAST_DAYS}))"))
        .selectExpr(
            *FORECAST_DAY_KEY,
            "climate_zone",
            "get(boosted_run.temps, horizon - 1) AS boosted",
            "get(transformer_run.temps, horizon - 1) AS transformer",
            f"{zone_weight_sql()} AS share",
            "coalesce(share * boosted + (1 - share) * transformer, boosted, transformer) AS ensemble",
        )
        .filter("ensemble IS NOT NULL")
        .selectExpr(
            "* EXCEPT (share)",
            *_interval_bounds_sql(
                f"coalesce(abs(boosted - transformer) / 2, {SINGLE_MODEL_MARGIN}D)"
            ),
        )
    )


def inverse_error_weights(pairs: DataFrame) -> DataFrame:
    """Compute ``mae`` and an unnormalised ``weight`` per country and model; unscored models get weight 0."""
    return (
        pairs.groupBy("country", "model_name")
        .agg(metrics.mae())
        .withColumn("weight", metrics.inverse_error_weight("mae"))
    )


def blend_by_weight(pairs: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute the weighted mean of each day's available forecasts, with a margin of one standard deviation."""
    return (
        pairs.join(weights, ["country", "model_name"])
        .groupBy(*FORECAST_DAY_KEY)
        .agg(
            F.expr("int(count(*)) AS model_count"),
            F.expr(
                "coalesce(try_divide(sum(weight * predicted), sum(weight)), avg(predicted)) AS ensemble"
            ),
            F.stddev_pop("predicted").alias("spread"),
            F.max("actual").alias("actual"),
        )
        .selectExpr("* EXCEPT (actual)", *_interval_bounds_sql("spread"), "actual")
    )


def score_fixed_blends(
    pairs: DataFrame, weights: Mapping[str, float] = FIXED_WEIGHTS
) -> DataFrame:
    """Score the models in ``weights`` and their 'average' and 'weighted' blends on days that all models cover."""
    pivoted = pairs.groupBy(*FORECAST_DAY_KEY, "actual").agg(
        *[
            F.expr(f"max(IF(model_name = '{model}', predicted, NULL)) AS {model}")
            for model in weights
        ]
    )
    blends = {
        "average": F.expr(f"({' + '.join(weights)}) / {len(weights)}"),
        "weighted": F.expr(
            " + ".join(f"{weight}D * {model}" for model, weight in weights.items())
        ),
    }
    predictors = [*weights, *blends]
    scores = (
        drop_null_rows(pivoted)
        .withColumns(blends)
        .unpivot(["actual"], predictors, "predictor", "predicted")
        .groupBy("predictor")
        .agg(F.count("*").alias("case_count"), metrics.mae(), metrics.rmse())
    )
    return top_ranked(scores, ["mae", "predictor"], len(predictors), "predictor_rank")


def zone_weighted_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the boosted and transformer forecasts using climate zone weights and add interval bounds."""
    return blend_by_zone(read_table(spark, data_dir, "issued_forecasts"))


def inverse_mae_ensemble(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Blend all models, weighted by inverse MAE per country, and save the weights."""
    workspace = Workspace(spark, data_dir, output_dir)
    pairs = materialize(
        load_pairs(workspace).select(
            "model_name", *FORECAST_DAY_KEY, "predicted", "actual"
        )
    )
    return blend_by_weight(
        pairs, workspace.save("ensemble_weights", inverse_error_weights(pairs))
    )


def fixed_weight_ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare simple and fixed-weight averages against the individual forest, boosted and ridge models."""
    pairs = load_scored_pairs(Workspace(spark, data_dir))
    return score_fixed_blends(pairs.filter(F.col("model_name").isin(*FIXED_WEIGHTS)))
