"""Forecast error metrics by model, horizon, zone and country, and residual diagnostics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import metrics
from skyledger.functions.columns import EPSILON
from skyledger.functions.geo import READING_ZONES
from skyledger.functions.normal import normal_quantile
from skyledger.operators.binning import equal_width_bins
from skyledger.operators.joins import lookup_join
from skyledger.operators.quantiles import quantile, value_distribution
from skyledger.operators.ranking import with_row_number, with_offsets
from skyledger.plans.evaluation.pairs import load_scored_pairs
from skyledger.sources.scratch import materialize
from skyledger.sources.workspace import Workspace


def build_leaderboard(pairs: DataFrame) -> DataFrame:
    """Rank models by RMSE and report each model's percentage improvement over the worst MAE."""
    scores = pairs.groupBy("model_name").agg(
        F.count("*").alias("pair_count"),
        metrics.mae(),
        metrics.rmse(),
        metrics.mape(),
        metrics.r2(),
    )
    ranked = with_row_number(scores, ["rmse", "model_name"], "place")
    improvement = metrics.improvement_pct(ranked.agg(F.max("mae")).scalar(), "mae")
    return ranked.select(
        *scores.columns,
        F.expr("int(place) AS model_rank"),
        improvement.alias("improvement_pct"),
    )


def errors_by_horizon_and_zone(pairs: DataFrame) -> DataFrame:
    """Compute MAE and RMSE per model, zone and horizon, with totals labelled zone 'All' and horizon 0."""
    zone = F.coalesce(READING_ZONES.name("latitude"), F.lit("Unknown")).alias("zone")
    partial_aggs = pairs.groupBy("model_name", zone, F.col("horizon").alias("day")).agg(
        F.count("*").alias("n"),
        F.expr("sum(abs(error)) AS absolute"),
        F.expr("sum(error * error) AS squared"),
    )
    return (
        partial_aggs.withColumn("climate_zone", F.expr("explode(array(zone, 'All'))"))
        .withColumn("horizon", F.expr("explode(array(day, 0))"))
        .groupBy("model_name", "climate_zone", "horizon")
        .agg(
            F.sum("n").alias("pair_count"),
            F.expr("sum(absolute) / sum(n) AS mae"),
            F.expr("sqrt(sum(squared) / sum(n)) AS rmse"),
        )
    )


def errors_by_country(pairs: DataFrame) -> DataFrame:
    """Rank countries by MAE for each model, labelling the best, median and worst in ``standing``."""
    scores = pairs.groupBy("model_name", "country").agg(
        F.count("*").alias("pair_count"), metrics.mae(), metrics.rmse()
    )
    return with_offsets(
        scores, [F.round("mae", 9), "country"], by=["model_name"]
    ).selectExpr(
        *scores.columns,
        "preceding + 1 AS country_rank",
        "CASE preceding WHEN 0 THEN 'best' WHEN total - 1 THEN 'worst' WHEN total div 2 THEN 'median' END AS standing",
    )


def error_distribution(pairs: DataFrame) -> DataFrame:
    """Compute the population moments of each model's errors and its 95th percentile absolute error."""
    errors = materialize(pairs.select("model_name", "error"))
    moments = errors.groupBy("model_name").agg(
        F.count("*").alias("pair_count"),
        F.avg("error").alias("error_mean"),
        F.stddev_pop("error").alias("error_std"),
        *[
            F.expr(
                f"IF(stddev_pop(error) < {EPSILON}, NULL, {moment}(error)) AS error_{moment}"
            )
            for moment in ("skewness", "kurtosis")
        ],
    )
    abs_errors = value_distribution(errors, F.abs("error"), ["model_name"])
    return moments.join(
        abs_errors.groupBy("model_name").agg(quantile(0.95).alias("abs_error_p95")),
        "model_name",
    )


def normal_qq_points(pairs: DataFrame) -> DataFrame:
    """Pair each model's sorted errors with normal quantiles (Filliben's plotting positions) and fit a line."""
    errors = pairs.select("model_name", "error", "forecast_id", "horizon")
    plotting_position = F.expr(
        """CASE WHEN preceding = total - 1 THEN pow(0.5D, 1 / total)
                WHEN preceding = 0 THEN 1 - pow(0.5D, 1 / total)
                ELSE (preceding + 1 - 0.3175D) / (total + 0.365D) END"""
    )
    ranked = with_offsets(
        errors, ["error", "forecast_id", "horizon"], by=["model_name"]
    )
    positions = ranked.withColumns(
        {"error_rank": F.col("preceding") + 1, "position": plotting_position}
    )
    points = positions.select(
        "model_name",
        "error_rank",
        "error",
        normal_quantile("position").alias("normal_quantile"),
    )
    coefficients = points.groupBy("model_name").agg(
        F.regr_slope("error", "normal_quantile").alias("slope"),
        F.regr_intercept("error", "normal_quantile").alias("intercept"),
    )
    joined = lookup_join(
        points, materialize(coefficients), ["model_name"], "error_rank"
    )
    return joined.selectExpr(
        *points.columns, "intercept + slope * normal_quantile AS fitted"
    )


def forecast_model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the external models by RMSE and save the leaderboard as CSV."""
    workspace = Workspace(spark, data_dir, output_dir)
    leaderboard = materialize(build_leaderboard(load_scored_pairs(workspace)))
    workspace.outputs.write_csv("forecast_leaderboard", leaderboard)
    return leaderboard


def forecast_error_by_horizon_and_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's error by forecast horizon (days 1 to 7), overall and per climate zone."""
    return errors_by_horizon_and_zone(load_scored_pairs(Workspace(spark, data_dir)))


def forecast_error_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by MAE for each model."""
    return errors_by_country(load_scored_pairs(Workspace(spark, data_dir)))


def residual_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each model's errors: bias, standard deviation, skewness, kurtosis and p95 absolute error."""
    return error_distribution(load_scored_pairs(Workspace(spark, data_dir)))


def residual_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the points of a normal Q-Q plot of each model's errors."""
    return normal_qq_points(load_scored_pairs(Workspace(spark, data_dir)))


def residual_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = 50
) -> DataFrame:
    """Count forecast errors across all models in equal-width bins, with the mean horizon of each bin."""
    errors = materialize(
        load_scored_pairs(Workspace(spark, data_dir)).select("error", "horizon")
    )
    return equal_width_bins(
        errors, "error", bins, F.avg("horizon").alias("mean_horizon")
    )
