"""Streaming jobs that maintain daily aggregates per country. Late readings are not dropped by a watermark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.columns import drop_null_rows
from skyledger.operators.timeseries import DAY_KEY
from skyledger.plans.preparation.cleaning import aggregate_by_country
from skyledger.plans.series.daily import DAILY_INPUTS, daily_series
from skyledger.sources.keyed_table import KeyedTable
from skyledger.sources.schemas import TEMPERATURE
from skyledger.sources.scratch import materialize
from skyledger.sources.store import Store
from skyledger.sources.workspace import Workspace
from skyledger.streaming.runner import StreamRunner, run_streams

RECENT_DAYS = 30
_RECENT_SCHEMA = (
    "country string, latest_date date, temps array<double>, readings array<bigint>"
)


def daily_table(store: Store) -> KeyedTable:
    return KeyedTable(store, "streamed_daily_series", DAY_KEY, "obs_date")


def recent_table(store: Store) -> KeyedTable:
    return KeyedTable(store, "recent_history", ["country"])


def start_daily_series(
    runner: StreamRunner, fixes_df: DataFrame
) -> list[StreamingQuery]:
    """Upsert the daily rows updated by each batch. Rows hold totals, so reprocessing a batch is idempotent."""
    daily_df = daily_series(runner.read("observations"), fixes_df)
    table = daily_table(runner.store).created(daily_df.schema)
    return [
        runner.for_each_batch(
            table.name, daily_df, lambda batch_df, _: table.upsert(batch_df)
        )
    ]


def compute_recent_history_updates(
    history_df: DataFrame, readings_df: DataFrame, fixes_df: DataFrame
) -> DataFrame:
    """Return updated recent-history rows for the countries in ``readings_df``.

    A country's latest date never decreases, so days that fall out of the window can be discarded.
    """
    valid_df = drop_null_rows(readings_df, ["country", "last_updated", TEMPERATURE])
    totals_df = valid_df.selectExpr(
        "country",
        "to_date(last_updated) AS obs_date",
        f"{TEMPERATURE} AS total",
        "1L AS n",
    )
    new_totals_df = materialize(aggregate_by_country(totals_df, fixes_df, ["obs_date"]))
    existing_totals_df = (
        history_df.join(
            new_totals_df.select("country").distinct(), "country", "left_semi"
        )
        .selectExpr(
            "country",
            "latest_date",
            "posexplode(arrays_zip(temps, readings)) AS (offset, day)",
        )
        .filter("day.readings > 0")
        .withColumn(
            "obs_date", F.expr(f"date_sub(latest_date, {RECENT_DAYS - 1} - offset)")
        )
        .selectExpr(*DAY_KEY, "day.temps * day.readings AS total", "day.readings AS n")
    )
    stats_by_date = F.map_from_entries(F.collect_list(F.struct("obs_date", "day")))
    window_expr = f"transform(sequence({RECENT_DAYS - 1}, 0), back -> days[date_sub(latest_date, back)])"
    return (
        new_totals_df.unionByName(existing_totals_df)
        .repartition("country")
        .groupBy(*DAY_KEY)
        .agg(F.expr("struct(sum(total) / sum(n) AS mean, sum(n) AS n) AS day"))
        .groupBy("country")
        .agg(F.max("obs_date").alias("latest_date"), stats_by_date.alias("days"))
        .selectExpr("country", "latest_date", f"{window_expr} AS recent")
        .selectExpr(
            "country", "latest_date", "recent.mean AS temps", "recent.n AS readings"
        )
    )


def start_recent_history(
    runner: StreamRunner, fixes_df: DataFrame
) -> list[StreamingQuery]:
    """Start the recent-history query, using the stored table as its only state. Unlike a stateful
    function keyed by country, this pre-aggregates a large country's readings by day before the shuffle.
    """
    table = recent_table(runner.store).created(_RECENT_SCHEMA)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.note("batch", -1):
            table.upsert(
                compute_recent_history_updates(table.read(), batch_df, fixes_df),
                batch=batch_id,
            )

    readings_df = runner.read("observations").select(
        "row_id", "country", "last_updated", TEMPERATURE
    )
    return [runner.for_each_batch(table.name, readings_df, upsert_batch)]


def recent_history(store: Store) -> DataFrame:
    """Return each country's recent history with a count of non-null days and a completeness flag."""
    return (
        recent_table(store)
        .read()
        .selectExpr(
            "* EXCEPT (readings)",
            "size(array_compact(temps)) AS day_count",
            f"day_count = {RECENT_DAYS} AS is_complete",
        )
    )


def stream_daily_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the daily table, revising earlier days when late readings arrive."""
    workspace = Workspace(spark, data_dir, output_dir)
    fixes_df = workspace.source("country_fixes")
    source_columns = {"observations": ["row_id", *DAILY_INPUTS]}
    run_streams(
        workspace,
        "daily",
        lambda runner: start_daily_series(runner, fixes_df),
        source_columns,
        landing_dir,
        interval,
    )
    return daily_table(workspace.outputs).read()


def stream_recent_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each country's latest 30 days of temperatures as input for the next forecast."""
    workspace = Workspace(spark, data_dir, output_dir)
    fixes_df = workspace.source("country_fixes")
    source_columns = {
        "observations": ["row_id", "country", "last_updated", TEMPERATURE]
    }
    run_streams(
        workspace,
        "recent",
        lambda runner: start_recent_history(runner, fixes_df),
        source_columns,
        landing_dir,
        interval,
    )
    return recent_history(workspace.outputs)
