"""Ingest landed feed files and archive responses into the stored tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import drop_null_rows
from skyledger.operators.dedupe import keep_last, split_duplicate_candidates
from skyledger.operators.joins import prefiltered_join, lookup_join
from skyledger.operators.timeseries import DAY_KEY
from skyledger.plans.series.daily import (
    DAILY_COLUMNS,
    DAILY_INPUTS,
    merge_daily_aggregates,
    build_daily_aggregates,
)
from skyledger.sources.archive import archive_days
from skyledger.sources.conforming import ConformedFiles
from skyledger.sources.feed import (
    get_malformed_lines,
    write_lines,
    parse_readings,
    read_lines,
    read_numbered_lines,
)
from skyledger.sources.keyed_table import KeyedTable
from skyledger.sources.layouts import MIN_TYPE_MATCH_PERCENT, CsvFiles, merge_schemas
from skyledger.sources.schemas import SOURCE_COLUMNS
from skyledger.sources.scratch import materialize
from skyledger.sources.sizing import with_small_tasks
from skyledger.sources.store import Store
from skyledger.sources.tables import table_path
from skyledger.sources.workspace import Workspace

READING_KEY = ["country", "location_name", "last_updated"]


def ingest_folder(store: Store, landing_dir: str) -> DataFrame:
    """Load a directory of CSV files into a readings table and quarantine malformed lines."""
    lines = read_lines(store.spark, landing_dir)
    store.write_table("quarantined_lines", get_malformed_lines(lines))
    return store.write_table("feed_readings", parse_readings(lines))


def get_latest_readings(readings: DataFrame, order_by: str) -> DataFrame:
    """Return the source columns of the latest reading per ``READING_KEY``, dropping rows with a null in the key."""
    candidates, unique_rows = split_duplicate_candidates(
        drop_null_rows(readings, READING_KEY), READING_KEY
    )
    return unique_rows.unionByName(keep_last(candidates, READING_KEY, order_by)).select(
        *SOURCE_COLUMNS
    )


def merge_feed(table: KeyedTable, lines: DataFrame) -> DataFrame:
    """Upsert the feed readings and return the full table with each row's ``merge_action``."""
    readings = materialize(parse_readings(lines))
    has_null_key = " OR ".join(f"{name} IS NULL" for name in READING_KEY)
    table.store.write_table("quarantined_lines", get_malformed_lines(lines))
    table.store.write_table("keyless_readings", readings.filter(has_null_key))

    changes = materialize(get_latest_readings(readings, "line_id"))
    existing = table.matching(changes).select(
        *READING_KEY, F.lit("updated").alias("merge_action")
    )
    actions = (
        changes.select(*READING_KEY)
        .join(existing, READING_KEY, "left")
        .fillna({"merge_action": "inserted"})
    )
    table.upsert(changes)
    merged = prefiltered_join(
        table.read(), materialize(actions), READING_KEY, "left"
    ).fillna({"merge_action": "kept"})
    return merged.select(*SOURCE_COLUMNS, "merge_action")


def upsert_daily_aggregates(
    table: KeyedTable, lines: DataFrame, fixes: DataFrame
) -> DataFrame:
    """Merge readings from unprocessed files into a table built by ``build_daily_aggregates``.

    Returns the changed daily rows. Historical readings are not reread, and the list of applied
    files is committed atomically with the aggregates, so no file is counted twice.
    """
    applied_files = lines.select("file_name").distinct()
    if previous_path := table.note("applied_files"):
        previous_files = lines.sparkSession.read.parquet(previous_path)
        lines = lookup_join(
            lines, previous_files, ["file_name"], "line_id", "left_anti"
        )
        applied_files = applied_files.unionByName(previous_files).distinct()
    readings = parse_readings(lines).select("line_id", *DAILY_INPUTS)
    new_days = materialize(build_daily_aggregates(readings, fixes, order="line_id"))
    changed = materialize(merge_daily_aggregates(table.matching(new_days), new_days))
    with table.store.publish("applied_files") as manifest:
        manifest.write_table(applied_files, "rows")
    table.upsert(
        changed.select(*new_days.columns), applied_files=f"{manifest.path}/rows"
    )
    return changed.select(*DAILY_COLUMNS, "new_readings", "merge_action")


def refresh_daily_table(workspace: Workspace) -> tuple[KeyedTable, DataFrame]:
    """Apply the feed to the daily table and return the table and its changed rows.

    The table is initialized from the observations if it does not exist.
    """
    table = KeyedTable(workspace.outputs, "refreshed_daily_series", DAY_KEY, "obs_date")
    fixes = workspace.source("country_fixes")
    if not table.exists():
        table.replace(build_daily_aggregates(workspace.source("observations"), fixes))
    return table, upsert_daily_aggregates(table, workspace.source("feed_lines"), fixes)


def import_observations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv: str,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Initialize the ``observations`` table in ``data_dir`` from a CSV file or a directory of CSV files.

    Each file is parsed using its own header, and ``renames`` maps header names to source columns. An existing
    table is never overwritten, and malformed lines are quarantined.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    files = ConformedFiles.of(read_numbered_lines(spark, csv), renames)
    readings = files.readings().selectExpr("line_id AS row_id", *SOURCE_COLUMNS)
    readings.write.parquet(table_path(data_dir, "observations"))
    workspace.outputs.write_table("file_layouts", files.layouts())
    workspace.outputs.write_table("quarantined_lines", files.damaged())
    return workspace.source("observations")


def ingest_feed_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
) -> DataFrame:
    """Load CSV files of readings into a typed table and quarantine malformed lines.

    Reads from ``landing_dir``. If it is omitted, the ``feed_lines`` table is first written out as files.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    if landing_dir is None:
        with workspace.outputs.publish("landed_files") as landing:
            landing_dir = f"{landing.path}/files"
            write_lines(workspace.source("feed_lines"), landing_dir)
    return ingest_folder(workspace.outputs, landing_dir)


def infer_feed_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    min_match_percent: int = MIN_TYPE_MATCH_PERCENT,
) -> DataFrame:
    """Load CSV files of any schema into one table and return each file's inferred column types and mismatches.

    Reads from ``landing_dir`` if given, otherwise from the ``feed_lines`` table. The merged schema
    is saved with the table, and malformed lines are quarantined.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    files = CsvFiles.of(
        read_numbered_lines(spark, landing_dir)
        if landing_dir
        else workspace.source("feed_lines")
    )
    column_types = workspace.save(
        "inferred_column_types", files.column_types(min_match_percent)
    )
    schema = merge_schemas(column_types)
    with workspace.outputs.publish("inferred_feed") as version:
        version.write_document("schema", schema.jsonValue())
        version.write_table(files.as_table(column_types, schema))
    workspace.outputs.write_table("inferred_feed_quarantine", files.damaged())
    return column_types


def conform_feed_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    renames: Mapping[str, str] | None = None,
    fill_gaps: bool = True,
) -> DataFrame:
    """Conform CSV files to the readings schema, filling missing measures from their alternate-unit columns.

    Reads from ``landing_dir`` if given, otherwise from the ``feed_lines`` table. ``renames`` maps a
    provider's column names to source columns. Each file's layout is saved, and malformed lines are quarantined.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    lines = (
        read_numbered_lines(spark, landing_dir)
        if landing_dir
        else workspace.source("feed_lines")
    )
    files = ConformedFiles.of(lines, renames)
    workspace.outputs.write_table("file_layouts", files.layouts())
    workspace.outputs.write_table("conformed_feed_quarantine", files.damaged())
    return workspace.outputs.write_table("conformed_feed", files.readings(fill_gaps))


def upsert_feed_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected readings into the stored table, keeping one row per location and timestamp."""
    workspace = Workspace(with_small_tasks(spark), data_dir, output_dir)
    table = KeyedTable(
        workspace.outputs, "current_observations", READING_KEY, "last_updated"
    )
    if not table.exists():
        table.replace(get_latest_readings(workspace.source("observations"), "row_id"))
    return merge_feed(table, workspace.source("feed_lines"))


def incremental_daily_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored daily table with newly landed files, writing only the affected days."""
    _, changed = refresh_daily_table(Workspace(spark, data_dir, output_dir))
    return changed


def flatten_archive_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the external archive responses as one row per location and day, keeping the latest response."""
    workspace = Workspace(spark, data_dir, output_dir)
    return workspace.save(
        "archive_days", archive_days(workspace.source("archive_responses"))
    )
