"""Per-country feature tables, model eligibility checks, validation folds and baseline scores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import metrics
from skyledger.functions.calendar import cyclical_encoding
from skyledger.functions.columns import drop_null_rows
from skyledger.operators.splits import TRAIN_TEST, positional_split
from skyledger.operators.timeseries import (
    DAY_KEY,
    country_date_window,
    with_row_position,
)
from skyledger.plans.series.daily import MEASURES, load_daily
from skyledger.sources.schemas import TEMPERATURE
from skyledger.sources.scratch import materialize
from skyledger.sources.workspace import Workspace

SHORT_LAGS = (1, 2, 3, 7)
SHORT_HISTORY_FEATURES = [
    *(f"temp_lag_{k}" for k in SHORT_LAGS),
    "temp_rolling_mean_7",
    "temp_rolling_std_7",
    "temp_rolling_mean_14",
]
SERIES_COLUMNS = [
    *DAY_KEY,
    *MEASURES,
    *SHORT_HISTORY_FEATURES,
    "day_of_week",
    "day_sin",
    "day_cos",
    "split",
]

# Maps each reason a country is ineligible for its own model to a SQL condition, in evaluation order.
ELIGIBILITY_CHECKS = {
    "insufficient_daily_data": "daily_rows < 20",
    "insufficient_after_features": "feature_rows < 15",
    "insufficient_test_data": "test_rows < 3",
}


def build_country_features(daily: DataFrame) -> DataFrame:
    """Add short lags and rolling statistics, drop incomplete rows and mark each country's first 80% as 'train'.

    The rolling statistics include the current day, so these rows suit nowcasting and comparisons
    rather than true forecasts. Every row also has its country's row counts for ``ELIGIBILITY_CHECKS``.
    """
    window = country_date_window()

    def rolling(aggregate: Column, window_size: int) -> Column:
        frame = window.rowsBetween(1 - window_size, 0)
        return F.when(
            F.count(TEMPERATURE).over(frame) == window_size, aggregate.over(frame)
        )

    features = {
        **{f"temp_lag_{k}": F.lag(TEMPERATURE, k).over(window) for k in SHORT_LAGS},
        "temp_rolling_mean_7": rolling(F.avg(TEMPERATURE), 7),
        "temp_rolling_std_7": rolling(F.stddev_samp(TEMPERATURE), 7),
        "temp_rolling_mean_14": rolling(F.avg(TEMPERATURE), 14),
        "daily_rows": F.expr("count(*) OVER (PARTITION BY country)"),
    }
    complete_days = with_row_position(
        drop_null_rows(daily.select(*DAY_KEY, *MEASURES).withColumns(features))
    )
    return complete_days.withColumnRenamed("series_length", "feature_rows").withColumns(
        {
            "day_of_week": F.weekday("obs_date"),
            **cyclical_encoding("day", "weekday(obs_date)", 7),
            "split": positional_split("row_position", "feature_rows", TRAIN_TEST),
            "test_rows": F.expr(
                f"feature_rows - feature_rows * {TRAIN_TEST['train']} div 100"
            ),
        }
    )


def eligibility_status() -> Column:
    """Return the first of the ``ELIGIBILITY_CHECKS`` that a country fails, or 'eligible'."""
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in ELIGIBILITY_CHECKS.items()
    )
    return F.expr(f"CASE {cases} ELSE 'eligible' END")


def filter_eligible(features: DataFrame) -> DataFrame:
    return features.filter(eligibility_status() == "eligible").select(*SERIES_COLUMNS)


def build_eligible_features(daily: DataFrame) -> DataFrame:
    """Build features for the countries that pass all eligibility checks."""
    return filter_eligible(build_country_features(daily))


def eligibility_report(daily: DataFrame, features: DataFrame) -> DataFrame:
    """Report row counts and eligibility status per country, given ``features`` from ``build_country_features``."""
    feature_counts = features.select("country", "feature_rows", "test_rows").distinct()
    row_counts = (
        daily.groupBy("country")
        .agg(F.count("*").alias("daily_rows"))
        .join(feature_counts, "country", "left")
    )
    return row_counts.fillna(0).withColumn("status", eligibility_status())


def expanding_folds(df: DataFrame, folds: int) -> DataFrame:
    """Return the expanding train period and the test period that follows it, per country and ``fold``."""
    dates = df.groupBy("country").agg(
        F.sort_array(F.collect_list("obs_date")).alias("dates")
    )
    return (
        dates.filter(f"size(dates) > {folds}")
        .selectExpr(
            "*",
            f"explode(sequence(1, {folds})) AS fold",
            f"size(dates) div {folds + 1} AS test_size",
        )
        .withColumn(
            "train_size", F.expr(f"size(dates) - ({folds + 1} - fold) * test_size")
        )
        .selectExpr(
            "country",
            "fold",
            "train_size",
            "test_size",
            "dates[0] AS train_start",
            "dates[train_size - 1] AS train_end",
            "dates[train_size] AS test_start",
            "dates[train_size + test_size - 1] AS test_end",
        )
    )


def score_naive_baseline(features: DataFrame) -> DataFrame:
    """Compute per-country test metrics for a baseline that predicts the previous temperature."""
    error_metrics = [
        metric("temp_lag_1", TEMPERATURE)
        for metric in (metrics.mae, metrics.rmse, metrics.mape)
    ]
    return (
        features.filter("split = 'test'")
        .groupBy("country")
        .agg(F.count("*").alias("test_size"), *error_metrics)
    )


def series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-country feature table with a chronological train/test split."""
    return build_country_features(load_daily(Workspace(spark, data_dir))).select(
        *SERIES_COLUMNS
    )


def model_eligibility_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which countries have enough data for their own model, and which check the others fail."""
    daily = materialize(
        load_daily(Workspace(spark, data_dir)).select(*DAY_KEY, *MEASURES)
    )
    report = materialize(eligibility_report(daily, build_country_features(daily)))
    status_counts = report.groupBy("status").agg(F.count("*").alias("status_count"))
    return report.join(F.broadcast(status_counts), "status").select(
        *report.columns, "status_count"
    )


def walk_forward_folds(
    spark: SparkSession, data_dir: str, *, folds: int = 5
) -> DataFrame:
    """Build each country's walk-forward folds, in which the test period always follows the train period."""
    return expanding_folds(
        build_country_features(load_daily(Workspace(spark, data_dir))), folds
    )


def naive_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the persistence forecast for each eligible country, as the baseline that all models must beat."""
    return score_naive_baseline(
        build_eligible_features(load_daily(Workspace(spark, data_dir)))
    )
