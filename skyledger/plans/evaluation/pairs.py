"""Daily forecast values joined to observed temperatures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import metrics
from skyledger.functions.calendar import day_name
from skyledger.functions.geo import READING_ZONES, place_labels
from skyledger.operators.dedupe import keep_last
from skyledger.plans.series.daily import load_daily
from skyledger.plans.series.windows import FORECAST_DAYS
from skyledger.sources.schemas import TEMPERATURE
from skyledger.sources.scratch import materialize
from skyledger.sources.workspace import Workspace

FORECAST_KEY = ["model_name", "country", "start_date"]


def forecast_days(forecasts: DataFrame) -> DataFrame:
    """Explode the latest forecasts into one row per day; a reissue supersedes earlier versions even if empty."""
    truncated = forecasts.filter("country IS NOT NULL").withColumn(
        "temps", F.slice("temps", 1, FORECAST_DAYS)
    )
    return (
        keep_last(truncated, FORECAST_KEY, "forecast_id")
        .selectExpr("*", "posexplode(temps) AS (offset, predicted)")
        .filter("predicted IS NOT NULL")
        .selectExpr(
            *FORECAST_KEY,
            "offset + 1 AS horizon",
            "forecast_id",
            "latitude",
            "date_add(start_date, offset) AS target_date",
            "predicted",
        )
    )


def join_actuals(predictions: DataFrame, daily: DataFrame) -> DataFrame:
    """Add ``actual`` and ``error``; each (country, date) join key matches at most seven forecasts per model."""
    actuals = daily.selectExpr(
        "country", "obs_date AS target_date", f"{TEMPERATURE} AS actual"
    )
    joined = predictions.join(actuals, ["country", "target_date"], "left")
    return joined.selectExpr(
        *predictions.columns, "actual", "predicted - actual AS error"
    )


def build_response_documents(pairs: DataFrame) -> DataFrame:
    """Build one nested row per forecast with its location, daily values and summary."""
    day_struct = F.struct(
        F.col("horizon").alias("day_index"),
        F.col("target_date").alias("forecast_date"),
        day_name("target_date").alias("day_name"),
        F.col("predicted").alias("temperature"),
        "actual",
        F.abs("error").alias("abs_error"),
    )
    labels = place_labels("latitude", READING_ZONES)
    return (
        pairs.withColumns(labels)
        .groupBy("forecast_id", "model_name", "country", *labels)
        .agg(
            F.sort_array(F.collect_list(day_struct)).alias("days"),
            F.struct(*metrics.forecast_summary("predicted", "horizon")).alias(
                "summary"
            ),
        )
    )


def load_pairs(workspace: Workspace) -> DataFrame:
    return join_actuals(
        forecast_days(workspace.source("issued_forecasts")), load_daily(workspace)
    )


def load_scored_pairs(workspace: Workspace) -> DataFrame:
    """Load the forecast days that have an observed temperature."""
    return load_pairs(workspace).filter("actual IS NOT NULL")


def forecast_actual_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the latest forecasts into daily rows and join the observed temperatures."""
    return load_pairs(Workspace(spark, data_dir))


def forecast_response_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the latest version of each forecast as a JSON document with its daily values, actuals and trend."""
    workspace = Workspace(spark, data_dir, output_dir)
    documents = materialize(build_response_documents(load_pairs(workspace)))
    workspace.outputs.write_json_lines("forecast_documents", documents)
    return documents
