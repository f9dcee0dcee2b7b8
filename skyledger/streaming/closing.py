"""Publish each country's daily aggregate once, after the watermark passes the end of the day.

The watermark trails the latest event time across all countries. Spark keeps state only for open days,
so state size scales with the number of countries rather than the length of the stream. The trade-off
is that readings for a closed day are excluded from its aggregate and written to a late readings table.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.columns import drop_null_rows
from skyledger.plans.series.daily import (
    AVERAGED_MEASURES,
    DAILY_COLUMNS,
    DAILY_SCHEMA,
    build_daily_aggregates,
)
from skyledger.session import with_settings
from skyledger.sources.appended_table import AppendOnlyTable
from skyledger.sources.schemas import TABLE_SCHEMAS
from skyledger.sources.scratch import materialize
from skyledger.sources.store import Store
from skyledger.sources.workspace import Workspace
from skyledger.streaming.deliveries import DeliverySimulator
from skyledger.streaming.runner import LandingZone, StreamRunner, await_queries

WATERMARK_DELAY_HOURS = 48

_SETTINGS = {
    # Windows are aligned to midnight UTC, so the readings' local timestamps must be interpreted as UTC.
    "spark.sql.session.timeZone": "UTC",
    # By default Spark filters late rows using the previous batch's watermark, which lets some into a closed day.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
}
# Spark's initial watermark is the Unix epoch. Shift event time forward 2,000 years so that no date starts out closed.
_DAYS_AHEAD = 730_485


def closed_days(store: Store) -> AppendOnlyTable:
    """Return the table of closed days, with a count per mean so that late readings can be merged by weighted average."""
    count_columns_ddl = ", ".join(f"{name}_count bigint" for name in AVERAGED_MEASURES)
    return AppendOnlyTable(store, "closed_days", f"{DAILY_SCHEMA}, {count_columns_ddl}")


def late_readings(store: Store) -> AppendOnlyTable:
    return AppendOnlyTable(store, "late_readings", TABLE_SCHEMAS["observations"])


def premature_readings(store: Store) -> AppendOnlyTable:
    return AppendOnlyTable(store, "premature_readings", TABLE_SCHEMAS["observations"])


def _is_premature(max_lead_hours: int | None) -> Column:
    """Flag future-dated readings using file modification time, which unlike wall-clock time is stable across retries."""
    if max_lead_hours is None:
        return F.lit(False)
    return F.expr(
        f"timestamp(last_updated) > _metadata.file_modification_time + INTERVAL {max_lead_hours} HOURS"
    )


def aggregate_daily_windows(
    readings: DataFrame, country_fixes: DataFrame, delay_hours: int
) -> DataFrame:
    """Aggregate readings into daily event-time windows, which append mode emits and evicts from state as they close."""
    event_time = F.expr(f"timestamp(last_updated) + INTERVAL {_DAYS_AHEAD} DAYS")
    watermarked = readings.withColumn("event_time", event_time).withWatermark(
        "event_time", f"{delay_hours} hours"
    )
    daily = build_daily_aggregates(
        watermarked, country_fixes, day="window(event_time, '1 day')"
    )
    return daily.withColumn("obs_date", F.date_sub("obs_date.start", _DAYS_AHEAD))


def start_closed_days(
    streams: StreamRunner,
    country_fixes: DataFrame,
    delay_hours: int,
    max_lead_hours: int | None = None,
    after_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start a query that appends to ``closed_days``, ``late_readings`` and ``premature_readings``.

    A single query writes all three tables. Separate queries could split the files into different
    micro-batches and disagree on whether a reading is late.
    """
    store = Store(with_settings(streams.store.spark, _SETTINGS), streams.store.root)
    streams = StreamRunner(store, streams.landings, streams.interval)
    closed_table = closed_days(store)
    late_table = late_readings(store)
    readings = drop_null_rows(streams.read("observations"), ["country", "last_updated"])
    premature_table = premature_readings(store)
    is_premature = _is_premature(max_lead_hours)
    row_struct = F.struct("*")
    daily = aggregate_daily_windows(
        readings.filter(~is_premature), country_fixes, delay_hours
    ).select(row_struct.alias("day"))
    classified = readings.select(
        F.when(~is_premature, row_struct).alias("reading"),
        F.when(is_premature, row_struct).alias("ahead"),
    )
    combined = daily.unionByName(classified, allowMissingColumns=True)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark does not expose the rows it drops, so track the watermark date in the late readings table's metadata.
        first_open_day = late_table.note("first_open_day", -_DAYS_AHEAD)
        observation = Observation()
        is_late = f"unix_date(to_date(reading.last_updated)) < {first_open_day}"
        watermark = f"max(reading.last_updated) - INTERVAL {delay_hours} HOURS"
        metric_exprs = {
            "days": "count(day)",
            "late": f"count_if({is_late})",
            "open": f"unix_date(to_date({watermark}))",
        }
        metrics = [
            F.count("ahead").alias("ahead"),
            *[F.expr(expr).alias(name) for name, expr in metric_exprs.items()],
        ]
        output_df = materialize(
            batch_df.observe(observation, *metrics).filter(
                f"day IS NOT NULL OR ahead IS NOT NULL OR {is_late}"
            )
        )
        if observation.get["ahead"]:
            premature_table.append(
                batch_id, output_df.filter("ahead IS NOT NULL").select("ahead.*")
            )
        if observation.get["days"]:
            closed_table.append(
                batch_id, output_df.filter("day IS NOT NULL").select("day.*")
            )
        late_df = (
            output_df.filter("reading IS NOT NULL").select("reading.*")
            if observation.get["late"]
            else None
        )
        first_open_day = (
            first_open_day
            if observation.get["open"] is None
            else max(first_open_day, observation.get["open"])
        )
        late_table.append(batch_id, late_df, first_open_day=first_open_day)
        if after_batch:
            after_batch(batch_id)

    return streams.for_each_batch(closed_table.name, combined, write_batch, "append")


def stream_closed_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    interval: str | None = None,
    delay_hours: int = WATERMARK_DELAY_HOURS,
    max_lead_hours: int | None = None,
    deliveries: int = 10,
) -> DataFrame:
    """Publish each country's final daily aggregate when the day closes, and store late readings separately.

    A day closes when a reading from any country is ``delay_hours`` past its end, so one bad timestamp
    could close years of windows. To prevent this, ``max_lead_hours`` quarantines readings dated more than
    that many hours after their file's modification time. Local time can be up to 14 hours ahead of UTC.
    Without ``landing_dir``, the stored readings are replayed in arrival order in ``deliveries`` batches.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    country_fixes = workspace.source("country_fixes")
    if landing_dir:
        streams = StreamRunner(
            workspace.outputs,
            {"observations": LandingZone(f"{landing_dir}/observations")},
            interval,
        )
        await_queries(
            [start_closed_days(streams, country_fixes, delay_hours, max_lead_hours)]
        )
    else:
        simulator = DeliverySimulator(workspace, "closing_deliveries", deliveries)
        simulator.land(0)
        streams = StreamRunner(
            workspace.outputs, {"observations": simulator.landing}, interval="0 seconds"
        )
        query = start_closed_days(
            streams,
            country_fixes,
            delay_hours,
            max_lead_hours,
            lambda batch_id: simulator.land(batch_id + 1),
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    return closed_days(workspace.outputs).read().select(*DAILY_COLUMNS)
