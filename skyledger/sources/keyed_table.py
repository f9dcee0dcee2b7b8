"""A merge-on-read table whose upsert cost scales with the size of the changes rather than the table."""

from collections.abc import Collection, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.operators.dedupe import keep_last
from skyledger.operators.joins import prefiltered_join
from skyledger.sources.store import Store, Version
from skyledger.sources.tables import local_table

_MONTH_PARTITION_COLUMN = "month_part"


class KeyedTable:
    """Base data partitioned by the month of ``date`` and merged on read with the deltas from recent upserts.

    Key columns must be non-null and include ``date``; a table without a date has a single partition.
    Compaction runs every ``compact_after`` upserts and rewrites only the affected partitions.
    Each version's commit marker lists all active directories, relative to the store root.
    Only one job may write to a table at a time.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        key: Sequence[str],
        date: str | None = None,
        compact_after: int = 16,
    ):
        self.store = store
        self.name = name
        self.key = list(key)
        self.date = date
        self.compact_after = compact_after
        self._last_written: Version | None = None

    def exists(self) -> bool:
        return bool(self._last_written or self.store.find(self.name))

    def created(self, schema: StructType | str) -> "KeyedTable":
        """Create an empty table with ``schema`` if it does not exist, and return ``self``."""
        if not self.exists():
            with self.store.publish(self.name, months={}, upserts=[]) as version:
                version.schemas["rows"] = local_table(
                    self.store.spark, [], schema
                ).schema.jsonValue()
        return self

    def note(self, name: str, default: Any = None) -> Any:
        """Return a metadata value committed with the latest write."""
        return self._current().notes.get(name, default) if self.exists() else default

    def replace(self, rows: DataFrame, **notes: Any) -> DataFrame:
        self._settle(rows, {}, notes)
        return self.read()

    def upsert(self, changes: DataFrame, **notes: Any) -> DataFrame:
        """Atomically upsert ``changes`` (one row per key) and return them as stored."""
        previous = self.created(changes.schema)._current()
        partitions = previous.notes["months"]
        with self.store.publish(
            self.name, previous, months=partitions, **notes
        ) as version:
            stored_changes = version.write_table(
                changes.select(*self._schema(previous).names)
            )
            delta_paths = version.notes["upserts"] = [
                *previous.notes["upserts"],
                self._relative(f"{version.path}/rows"),
            ]
        self._last_written = version
        if len(delta_paths) >= self.compact_after:
            self._settle(
                self.read(self.months_of(self._scan(version, delta_paths))),
                partitions,
                notes,
            )
        return stored_changes

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to ``months`` as returned by ``months_of``."""
        version = self._current()
        base_paths = [
            path
            for month, path in version.notes["months"].items()
            if months is None or month in months
        ]
        base = self._scan(version, base_paths)
        delta_paths = version.notes["upserts"]
        if not delta_paths:
            return base
        deltas = [
            self._scan(version, [path]).withColumn("_upsert", F.lit(i))
            for i, path in enumerate(delta_paths)
        ]
        changes = reduce(DataFrame.unionByName, deltas)
        changes = (
            changes
            if months is None
            else changes.filter(self._month().isin(list(months)))
        )
        latest = (
            keep_last(changes, self.key, "_upsert") if len(delta_paths) > 1 else changes
        ).drop("_upsert")
        unchanged = prefiltered_join(
            base, changes.select(*self.key), self.key, "left_anti"
        )
        return unchanged.unionByName(latest).select(*base.columns)

    def months_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct month partitions in ``rows``; their low cardinality makes them safe to collect."""
        return [month for (month,) in rows.select(self._month()).distinct().collect()]

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return stored rows whose key is in ``rows``; for small inputs, their months are scanned without a shuffle."""
        return self.read(self.months_of(rows)).join(
            rows.select(*self.key), self.key, "left_semi"
        )

    def _settle(
        self, rows: DataFrame, partitions: dict[str, str], notes: dict[str, Any]
    ) -> None:
        """Commit a compacted version (no deltas) in which ``rows`` overwrite their months in ``partitions``."""
        with self.store.publish(
            self.name, self._last_written, upserts=[], **notes
        ) as version:
            path = f"{version.path}/rows"
            rows.withColumn(_MONTH_PARTITION_COLUMN, self._month()).write.partitionBy(
                _MONTH_PARTITION_COLUMN
            ).parquet(path)
            partition_dirs = [
                name
                for name in self.store.files.names(path)
                if name.startswith(_MONTH_PARTITION_COLUMN)
            ]
            new_partitions = {
                name.partition("=")[2]: self._relative(f"{path}/{name}")
                for name in partition_dirs
            }
            version.notes["months"], version.schemas["rows"] = (
                partitions | new_partitions,
                rows.schema.jsonValue(),
            )
        self._last_written = version

    def _current(self) -> Version:
        """Return the latest version. Writers cache it, so a long-running stream never lists the version history."""
        return self._last_written or self.store.latest(self.name)

    def _month(self) -> Column:
        return (
            F.trunc(F.to_date(self.date), "month").cast("string")
            if self.date
            else F.lit("all")
        )

    def _scan(self, version: Version, relative_paths: Sequence[str]) -> DataFrame:
        spark = self.store.spark
        schema = self._schema(version)
        paths = [f"{self.store.root}/{path}" for path in relative_paths]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else local_table(spark, [], schema)
        )

    def _relative(self, path: str) -> str:
        return path.removeprefix(f"{self.store.root}/")

    @staticmethod
    def _schema(version: Version) -> StructType:
        return StructType.fromJson(version.schemas["rows"])
