"""Run streaming queries over landing directories or replay stored tables as streams."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from skyledger.sources.files import HadoopFileSystem, list_data_files
from skyledger.sources.schemas import TABLE_SCHEMAS
from skyledger.sources.store import Store
from skyledger.sources.tables import nan_to_null, table_path
from skyledger.sources.workspace import Workspace

REPLAY_BATCHES = 3
FILES_PER_BATCH = 10_000


class SourceChangedError(RuntimeError):
    """Raised when already processed source files are rewritten or removed; a stream cannot retract their rows."""


@dataclass(frozen=True)
class LandingZone:
    """A directory that receives the incoming Parquet files for one table."""

    folder: str
    files_per_batch: int = FILES_PER_BATCH


@dataclass(frozen=True)
class StreamRunner:
    """Run streaming queries over the tables in ``landings``, writing output and checkpoints to ``store``.

    Queries process all available data and stop, or run indefinitely if a trigger ``interval``
    (such as '1 minute') is set. On restart, they resume from their checkpoints.
    """

    store: Store
    landings: Mapping[str, LandingZone]
    interval: str | None = None

    def read(self, table: str) -> DataFrame:
        reader = self.store.spark.readStream.schema(TABLE_SCHEMAS[table])
        landing = self.landings[table]
        # Raise maxFileAge: by default, Spark ignores files more than a week older than the newest file.
        options = {
            "maxFilesPerTrigger": landing.files_per_batch,
            "recursiveFileLookup": True,
            "maxFileAge": "36500d",
        }
        return nan_to_null(reader.options(**options).parquet(landing.folder))

    def append(self, name: str, df: DataFrame) -> StreamingQuery:
        """Append to a Parquet sink, whose metadata log guarantees exactly-once writes."""
        return self._start(
            name,
            df.writeStream.format("parquet").option("path", self._table_path(name)),
        )

    def appended(self, name: str, schema: StructType | str) -> DataFrame:
        return self.store.spark.read.schema(schema).parquet(self._table_path(name))

    def for_each_batch(
        self,
        name: str,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "update",
    ) -> StreamingQuery:
        """Call ``process_batch`` with new or updated rows. The last batch may be redelivered after a restart."""
        return self._start(
            name, df.writeStream.outputMode(mode).foreachBatch(process_batch)
        )

    def _table_path(self, name: str) -> str:
        return f"{self.store.root}/{name}"

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{self.store.root}/progress/{name}")
            .trigger(**trigger)
            .start()
        )


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def run_streams(
    workspace: Workspace,
    name: str,
    start_queries: Callable[[StreamRunner], Sequence[StreamingQuery]],
    tables: Mapping[str, Sequence[str]],
    landing_dir: str | None,
    interval: str | None,
) -> StreamRunner:
    """Run the queries over ``<landing_dir>/<table>``, or replay the stored ``tables`` if ``landing_dir`` is unset.

    ``tables`` maps each table to its required columns. The first replay backfills the stream;
    later replays into the same output directory process only newly added files.
    """
    landings = {
        table: (
            LandingZone(f"{landing_dir}/{table}")
            if landing_dir
            else _prepare_replay_source(workspace, f"{name}_{table}", table, columns)
        )
        for table, columns in tables.items()
    }
    runner = StreamRunner(workspace.outputs, landings, interval)
    await_queries(start_queries(runner))
    return runner


def _prepare_replay_source(
    workspace: Workspace, name: str, table: str, columns: Sequence[str]
) -> LandingZone:
    """Return a landing zone for a stored table. Directories are read in place; a single file is split first."""
    path = table_path(workspace.data_dir, table)
    store = workspace.outputs
    current_files_df = list_data_files(workspace.spark, path)
    previous = store.find(name)
    if previous and not previous.table("files").subtract(current_files_df).isEmpty():
        raise SourceChangedError(
            f"files of {path} changed after they were streamed; replay into a new output folder"
        )
    is_directory = HadoopFileSystem(workspace.spark, path).is_folder(path)
    with store.publish(
        name, **(previous.notes if previous else {"folder": path})
    ) as manifest:
        files_df = manifest.write_table(current_files_df, "files")
        if not is_directory and not previous:
            manifest.notes["folder"] = f"{manifest.path}/rows"
            workspace.source(table).select(*columns).repartition(
                REPLAY_BATCHES
            ).write.parquet(manifest.notes["folder"])
    files_per_batch = (
        math.ceil(files_df.count() / REPLAY_BATCHES) if is_directory else 1
    )
    return LandingZone(
        manifest.notes["folder"], min(max(files_per_batch, 1), FILES_PER_BATCH)
    )
