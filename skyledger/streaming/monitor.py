"""Maintain daily error metrics for each model from the forecast and reading streams.

A stream-stream join cannot retract a match when a forecast is reissued or a late reading
changes a daily mean. Both streams are therefore aggregated into a fact table of latest values,
and errors are recomputed only for the dates that a micro-batch changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions import metrics
from skyledger.functions.columns import drop_null_rows
from skyledger.plans.preparation.cleaning import normalise_countries
from skyledger.plans.series.windows import FORECAST_DAYS
from skyledger.sources.keyed_table import KeyedTable
from skyledger.sources.schemas import TEMPERATURE
from skyledger.sources.store import Store
from skyledger.sources.workspace import Workspace
from skyledger.streaming.runner import StreamRunner, run_streams

_FACT_KEY = ["target_date", "country", "model_name", "horizon"]
_ERROR_KEY = ["model_name", "target_date"]
_ERROR_SCHEMA = "model_name string, target_date date, pair_count bigint, bias double, mae double, rmse double"


def error_table(store: Store) -> KeyedTable:
    return KeyedTable(store, "model_errors", _ERROR_KEY, "target_date")


def get_latest_facts(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the latest ``value`` per date, country, model and horizon. Horizon 0 holds the observed mean.

    Short forecasts are padded to seven days with nulls, so that they fully overwrite the forecast they replace.
    """
    predictions = (
        forecasts.filter("country IS NOT NULL")
        .withColumn("horizon", F.expr(f"explode(sequence(1, {FORECAST_DAYS}))"))
        .withColumn("target_date", F.expr("date_add(start_date, horizon - 1)"))
        .selectExpr(*_FACT_KEY, "forecast_id", "get(temps, horizon - 1) AS value")
    )
    actuals = drop_null_rows(
        readings, ["country", "last_updated", TEMPERATURE]
    ).selectExpr(
        "to_date(last_updated) AS target_date",
        "country",
        "'' AS model_name",
        "0 AS horizon",
        f"{TEMPERATURE} AS value",
    )
    combined = predictions.unionByName(actuals, allowMissingColumns=True)
    return combined.groupBy(*_FACT_KEY).agg(
        F.expr("IF(horizon = 0, avg(value), max_by(value, forecast_id)) AS value")
    )


def daily_errors(facts: DataFrame) -> DataFrame:
    """Compute error metrics per model and target date. ``pair_count`` is 0 if no forecast-actual pairs remain."""
    actual = "max(IF(horizon = 0, value, NULL)) OVER (PARTITION BY target_date, country) AS actual"
    pairs = facts.selectExpr(*_FACT_KEY, "value AS predicted", actual).filter(
        "horizon > 0"
    )
    return pairs.groupBy(*_ERROR_KEY).agg(
        F.expr("count(predicted - actual) AS pair_count"),
        F.expr("avg(predicted - actual) AS bias"),
        metrics.mae(),
        metrics.rmse(),
    )


def start_monitor(
    streams: StreamRunner, country_fixes: DataFrame
) -> list[StreamingQuery]:
    """Start the monitoring query. Both upserts write full values rather than deltas, so batch retries are idempotent."""
    facts_table = KeyedTable(streams.store, "monitored_facts", _FACT_KEY, "target_date")
    metrics_table = error_table(streams.store).created(_ERROR_SCHEMA)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        upserted = facts_table.upsert(batch_df.sortWithinPartitions("target_date"))
        affected_month_facts = facts_table.read(facts_table.months_of(upserted))
        affected_dates = upserted.select("target_date").distinct()
        metrics_table.upsert(
            daily_errors(
                affected_month_facts.join(
                    F.broadcast(affected_dates), "target_date", "left_semi"
                )
            )
        )

    facts_stream = get_latest_facts(
        streams.read("issued_forecasts"),
        normalise_countries(streams.read("observations"), country_fixes),
    )
    return [streams.for_each_batch(metrics_table.name, facts_stream, upsert_batch)]


def model_errors(store: Store) -> DataFrame:
    """Read the stored error metrics for each model and date with at least one forecast-actual pair."""
    return error_table(store).read().filter("pair_count > 0")


def stream_forecast_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Match forecasts and readings as they arrive, in either order, and update each model's daily error metrics."""
    workspace = Workspace(spark, data_dir, output_dir)
    country_fixes = workspace.source("country_fixes")
    replay_columns = {
        "issued_forecasts": [
            "forecast_id",
            "model_name",
            "country",
            "start_date",
            "temps",
        ],
        "observations": ["row_id", "country", "last_updated", TEMPERATURE],
    }
    run_streams(
        workspace,
        "monitor",
        lambda streams: start_monitor(streams, country_fixes),
        replay_columns,
        landing_dir,
        interval,
    )
    return model_errors(workspace.outputs)
