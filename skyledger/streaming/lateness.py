"""Handle late data: compare watermark delays and restate closed days that received late readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import drop_null_rows, percent
from skyledger.operators.timeseries import DAY_KEY
from skyledger.plans.preparation.cleaning import aggregate_by_country
from skyledger.plans.series.daily import (
    DAILY_COLUMNS,
    merge_daily_aggregates,
    build_daily_aggregates,
)
from skyledger.sources.schemas import TEMPERATURE
from skyledger.sources.scratch import materialize
from skyledger.sources.workspace import Workspace
from skyledger.streaming import closing
from skyledger.streaming.deliveries import delivery_index

CANDIDATE_DELAY_HOURS = (0, 6, 12, 24, 48, 96, 168, 336, 720, 1440)


def simulate_watermark_delays(
    readings: DataFrame,
    country_fixes: DataFrame,
    delays: Sequence[int],
    deliveries: int,
) -> DataFrame:
    """Simulate ``stream_closed_days`` for each watermark delay in ``delays``, without running the stream.

    Lateness depends only on a reading's date and delivery, so one aggregation is reused for all delays.
    """
    dated_readings = drop_null_rows(readings, ["country", "last_updated"]).select(
        "row_id",
        "country",
        F.to_date("last_updated").alias("obs_date"),
        delivery_index(readings, deliveries).alias("delivery"),
        F.col("last_updated").alias("latest"),
        F.lit(1).alias("readings"),
    )
    arrivals = materialize(
        aggregate_by_country(
            dated_readings,
            country_fixes,
            ["obs_date", "delivery"],
            latest="max(latest)",
        )
    )
    latest_per_delivery = arrivals.groupBy("delivery").agg(
        F.max("latest").alias("latest")
    )
    max_event_times = latest_per_delivery.selectExpr(
        "delivery",
        "max(latest) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS on_arrival",
        "max(latest) OVER () AS at_end",
    )

    def build_delay_outcome(hours: int) -> Column:
        def is_closed(event_time_col: str) -> str:
            return f"obs_date < to_date({event_time_col} - INTERVAL {hours} HOURS)"

        late_count = f"sum(IF({is_closed('on_arrival')}, readings, 0))"
        return F.expr(
            f"struct({hours} AS delay_hours, {late_count} AS late, max({is_closed('at_end')}) AS closed)"
        )

    outcomes = F.array(*map(build_delay_outcome, sorted(set(delays)))).alias("outcomes")
    joined = arrivals.join(F.broadcast(max_event_times), "delivery")
    daily_outcomes = joined.groupBy(*DAY_KEY).agg(
        F.sum("readings").alias("readings"), outcomes
    )
    return (
        daily_outcomes.select("readings", F.inline("outcomes"))
        .groupBy("delay_hours")
        .agg(
            F.sum("late").alias("late_readings"),
            percent(F.sum("late"), F.sum("readings")).alias("late_pct"),
            F.expr("count_if(closed AND late = 0) AS complete_days"),
            F.expr("count_if(late > 0 AND late < readings) AS incomplete_days"),
            F.expr("count_if(late = readings) AS missed_days"),
            F.expr("count_if(NOT closed) AS open_days"),
        )
    )


def restated_days(
    closed_df: DataFrame, late_df: DataFrame, country_fixes: DataFrame
) -> DataFrame:
    """Return corrected aggregates for the days with late readings, as if those readings had arrived on time.

    Means are merged as count-weighted averages, so on-time readings are not read again.
    """
    merged = merge_daily_aggregates(
        closed_df,
        build_daily_aggregates(late_df, country_fixes),
        f"old.{TEMPERATURE} AS published_temperature",
    )
    return merged.selectExpr(
        *DAILY_COLUMNS,
        "new_readings AS late_readings",
        "merge_action = 'updated' AS was_published",
        f"{TEMPERATURE} - published_temperature AS temperature_shift",
    )


def closing_delay_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    delays: Sequence[int] = CANDIDATE_DELAY_HOURS,
    deliveries: int = 10,
) -> DataFrame:
    """Report the trade-off between late readings and open days for each watermark delay, in hours.

    A closed country-day is complete if none of its readings are late, incomplete if some are,
    and missed if all are. The result is empty if there are no readings.
    """
    workspace = Workspace(spark, data_dir)
    return simulate_watermark_delays(
        workspace.source("observations"),
        workspace.source("country_fixes"),
        delays,
        deliveries,
    )


def restate_closed_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a correction for every closed day with late readings, leaving the published aggregates unchanged.

    Reads the output of ``stream_closed_days`` from ``output_dir``, or replays that stream first if none is given.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    if not output_dir:
        closing.stream_closed_days(spark, data_dir, workspace.outputs.root)
    late_table = closing.late_readings(workspace.outputs)
    workspace.outputs.latest(late_table.name)
    # A running stream commits a day before its late readings, so list late readings first to avoid missing their day.
    late_df = late_table.read()
    closed_df = closing.closed_days(workspace.outputs).read()
    return workspace.outputs.write_table(
        "restated_days",
        restated_days(closed_df, late_df, workspace.source("country_fixes")),
    )
