"""An append-only table written in streaming micro-batches."""

from typing import Any

from pyspark.sql import DataFrame

from skyledger.sources.store import Store
from skyledger.sources.tables import local_table


class AppendOnlyTable:
    """A table that commits each batch atomically as a separate, immutable version.

    Only one job may write to a table at a time.
    """

    def __init__(self, store: Store, name: str, schema: str):
        self.store = store
        self.name = name
        self.schema = schema
        self._latest = store.find(name)

    def note(self, name: str, default: Any = None) -> Any:
        """Return a metadata value committed with the latest batch."""
        return self._latest.notes.get(name, default) if self._latest else default

    def append(self, batch_id: int, df: DataFrame | None, **notes: Any) -> None:
        """Append a batch, which may be metadata-only. Idempotent: batches replayed after a restart are ignored."""
        if batch_id <= self.note("batch", -1):
            return
        with self.store.publish(
            self.name, self._latest, batch=batch_id, **notes
        ) as version:
            if df:
                version.write_table(df)
        self._latest = version

    def read(self) -> DataFrame:
        spark = self.store.spark
        paths = [
            f"{version.path}/rows"
            for version in self.store.history(self.name)
            if version.schemas
        ]
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else local_table(spark, [], self.schema)
        )
