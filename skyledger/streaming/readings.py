"""Record-level streaming jobs: feed ingestion and model scoring."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.models.trees import TreeModel
from skyledger.operators.dedupe import drop_local_duplicates
from skyledger.operators.rules import all_in_range
from skyledger.plans.quality.checks import NORMAL_WEATHER_RANGES
from skyledger.plans.training.temperature import (
    SCORING_INPUTS,
    saved_temperature_model,
    score_readings,
)
from skyledger.sources.feed import get_malformed_lines, parse_readings
from skyledger.sources.schemas import SOURCE_TYPES, to_ddl
from skyledger.sources.workspace import Workspace
from skyledger.streaming.runner import StreamRunner, run_streams

_SCORE_COLUMN_TYPES = {
    "row_id": "bigint",
    "actual": "double",
    "predicted": "double",
    "abs_error": "double",
    "in_bounds": "boolean",
}


def start_feed_ingest(streams: StreamRunner) -> list[StreamingQuery]:
    """Append deduplicated readings to 'streamed_readings' and malformed lines to 'streamed_quarantine'.

    Duplicates can arrive arbitrarily late, so there is no watermark. The deduplication state holds
    a 32-byte digest per distinct reading instead of the full record.
    """
    lines = streams.read("feed_lines")
    digest = F.expr("unhex(sha2(to_json(struct(*)), 256))")
    readings = drop_local_duplicates(
        parse_readings(lines.select("raw_line")).withColumn("digest", digest), "digest"
    )
    return [
        streams.append(
            "streamed_readings", readings.dropDuplicates(["digest"]).drop("digest")
        ),
        streams.append("streamed_quarantine", get_malformed_lines(lines)),
    ]


def start_scoring(streams: StreamRunner, model: TreeModel) -> list[StreamingQuery]:
    """Append each reading's prediction and error to 'scored_observations'."""
    in_bounds = F.coalesce(all_in_range(NORMAL_WEATHER_RANGES), F.lit(False))
    readings = streams.read("observations").select(
        *SCORING_INPUTS, in_bounds.alias("in_bounds")
    )
    return [
        streams.append(
            "scored_observations",
            score_readings(model, readings).select(*_SCORE_COLUMN_TYPES),
        )
    ]


def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest feed lines as they arrive, deduplicating readings and quarantining malformed lines."""
    workspace = Workspace(spark, data_dir, output_dir)
    replay_columns = {"feed_lines": ["line_id", "file_name", "raw_line"]}
    streams = run_streams(
        workspace, "feed", start_feed_ingest, replay_columns, landing_dir, interval
    )
    return streams.appended("streamed_readings", to_ddl(SOURCE_TYPES))


def stream_score_observations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score incoming readings with the saved temperature model and flag values outside normal weather ranges."""
    workspace = Workspace(spark, data_dir, output_dir)
    start_queries = partial(
        start_scoring, model=TreeModel.load(saved_temperature_model(workspace))
    )
    streams = run_streams(
        workspace,
        "scoring",
        start_queries,
        {"observations": SCORING_INPUTS},
        landing_dir,
        interval,
    )
    return streams.appended("scored_observations", to_ddl(_SCORE_COLUMN_TYPES))
