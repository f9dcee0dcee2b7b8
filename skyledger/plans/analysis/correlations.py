"""Correlations between measures. Each pair uses all rows in which both columns are non-null."""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import numeric_columns
from skyledger.operators.correlation import matrix_statistics, pairwise_statistics
from skyledger.operators.ranking import top_ranked
from skyledger.plans.preparation.cleaning import engineer
from skyledger.sources.schemas import AIR_QUALITY_COLUMNS, NUMERIC_COLUMNS, TEMPERATURE
from skyledger.sources.tables import read_table

AIR_QUALITY_COVARIATES = [TEMPERATURE, "humidity", "wind_kph", "pressure_mb"]
REDUNDANCY_THRESHOLD = 0.95


def target_correlations(
    df: DataFrame, features: Sequence[str], target: str, top: int
) -> DataFrame:
    """Rank features by signed correlation with ``target`` and flag the ``top`` highest and ``top`` lowest."""
    correlations = pairwise_statistics(df, [(feature, target) for feature in features])
    ranked = top_ranked(
        correlations, [F.round("correlation", 9).desc(), "x"], len(features), "place"
    )
    is_top_or_bottom = f"place <= {top} OR place > count(correlation) OVER () - {top}"
    return ranked.selectExpr(
        "x AS feature",
        "pair_count",
        "correlation",
        "IF(correlation IS NULL, NULL, place) AS correlation_rank",
        f"correlation IS NOT NULL AND ({is_top_or_bottom}) AS is_selected",
    )


def temperature_correlations(
    spark: SparkSession, data_dir: str, *, per_end: int = 8
) -> DataFrame:
    """Rank the engineered features by their correlation with temperature."""
    features = engineer(read_table(spark, data_dir, "observations")).drop("row_id")
    return target_correlations(
        features, numeric_columns(features), TEMPERATURE, per_end
    )


def redundant_feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the numeric columns and flag highly correlated pairs as redundant."""
    pairs = list(combinations(sorted(NUMERIC_COLUMNS), 2))
    return matrix_statistics(
        read_table(spark, data_dir, "observations"), pairs
    ).selectExpr(
        "x AS column_1",
        "y AS column_2",
        "pair_count",
        "correlation",
        f"coalesce(abs(correlation) > {REDUNDANCY_THRESHOLD}, false) AS is_redundant",
    )


def air_quality_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and regression line of each air quality measure against each weather covariate."""
    pairs = list(product(AIR_QUALITY_COVARIATES, AIR_QUALITY_COLUMNS))
    return pairwise_statistics(
        read_table(spark, data_dir, "observations"), pairs
    ).selectExpr(
        "y AS air_column",
        "x AS weather_column",
        "pair_count",
        "correlation",
        "slope",
        "intercept",
    )
