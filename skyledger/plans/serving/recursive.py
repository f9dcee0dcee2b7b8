"""Recursive seven-day country forecasts that use each day's prediction as input for the next."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import metrics
from skyledger.functions.calendar import day_features_sql
from skyledger.models.linear import LinearModel
from skyledger.operators.joins import lookup_join
from skyledger.plans.series.countries import (
    load_country_climate,
    climatological_temperature,
)
from skyledger.plans.series.daily import LAGS, load_complete_days
from skyledger.plans.series.windows import FORECAST_DAYS
from skyledger.plans.serving.points import with_actuals
from skyledger.plans.serving.requests import (
    load_and_validate_requests,
    explode_forecast,
)
from skyledger.plans.training.next_day import GLOBAL_LAG_MODEL, train_global_lag_model
from skyledger.sources.scratch import materialize
from skyledger.sources.workspace import Workspace

_START_KEY = ["country", "start_day"]


def history_features_sql(history_col: str) -> dict[str, str]:
    """Build SQL for the training table's history features from a temperature array ordered latest first."""

    def sum_sql(num_days: int, term: str = "past") -> str:
        return f"aggregate(slice({history_col}, 1, {num_days}), 0D, (total, past) -> total + {term})"

    sum_of_squares = sum_sql(7, f"pow(past - {sum_sql(7)} / 7, 2)")
    return {
        **{f"temp_lag_{k}": f"{history_col}[{k - 1}]" for k in LAGS},
        "temp_rolling_mean_7": f"{sum_sql(7)} / 7",
        "temp_rolling_mean_14": f"{sum_sql(14)} / 14",
        "temp_rolling_std_7": f"sqrt({sum_of_squares} / 6)",
    }


def forecast_recursively(
    df: DataFrame, model: LinearModel, horizon: int = FORECAST_DAYS
) -> DataFrame:
    """Add ``temps``, the forecasts from ``start_day`` onward, starting from a constant ``seed_temperature`` history.

    The recursion is an array fold within each row, so it needs neither a shuffle nor a Spark job per step.
    """
    prediction_sql = model.sql(
        {**day_features_sql("day"), **history_features_sql("history")}
    )
    history_sql = f"""aggregate(
        sequence(start_day, date_add(start_day, {horizon - 1})),
        array_repeat(seed_temperature, {max(LAGS)}),
        (history, day) -> concat(array({prediction_sql}), history))"""
    return df.withColumn(
        "temps", F.expr(f"reverse(slice({history_sql}, 1, {horizon}))")
    )


def recursive_country_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast seven days for each request with a known country by applying the saved next-day model recursively."""
    workspace = Workspace(spark, data_dir, output_dir)
    bundle = workspace.saved_model(GLOBAL_LAG_MODEL, train_global_lag_model)
    requests = load_and_validate_requests(workspace, "country").select(
        "request_id", *_START_KEY
    )
    daily = materialize(load_complete_days(workspace))

    countries = load_country_climate(workspace, daily).join(
        bundle.table("country_codes"), "country"
    )
    forecast_origins = (
        requests.select(*_START_KEY).distinct().join(countries, "country")
    )
    seeded = forecast_origins.withColumn(
        "seed_temperature", climatological_temperature("start_day")
    )
    predictions = materialize(
        forecast_recursively(seeded, LinearModel.load(bundle)).select(
            *_START_KEY, "seed_temperature", "temps"
        )
    )
    responses = materialize(
        lookup_join(
            with_actuals(requests, daily), predictions, _START_KEY, "request_id"
        )
    )
    workspace.outputs.write_table(
        "unknown_country_requests",
        responses.filter("temps IS NULL").select(*requests.columns),
    )

    forecast = explode_forecast(responses, "temps").withColumn(
        "actual", F.expr("actuals[day_index - 1]")
    )
    summaries = forecast.groupBy("request_id", "country").agg(
        *metrics.forecast_summary("temperature", "day_index")
    )
    workspace.outputs.write_table("country_forecast_summaries", summaries)
    return forecast.select(
        "request_id",
        "day_index",
        "country",
        "forecast_date",
        "day_name",
        "seed_temperature",
        "temperature",
        "actual",
    )
