"""Versioned storage for named outputs: tables, reports and models.

Each save creates a new directory ``<root>/<name>/v<number>-<tag>`` and writes a commit marker
last. Readers use the highest committed version. Outputs are therefore replaced atomically,
a failed job leaves the previous version current, and nothing is ever deleted. The random tag
prevents path collisions between concurrent writers.
"""

import io
import json
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.sources.files import HadoopFileSystem

_COMMIT_MARKER = "_COMMITTED"
_VERSION_PATTERN = re.compile(r"v(\d+)-[0-9a-f]+")
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class MissingOutputError(FileNotFoundError):
    """Raised when a requested output has no committed version or one of its files is missing."""


@dataclass
class Version:
    """An output version: a directory of tables, JSON documents and arrays, with metadata in its commit marker."""

    spark: SparkSession
    files: HadoopFileSystem
    path: str
    notes: dict[str, Any] = field(default_factory=dict)
    schemas: dict[str, Any] = field(default_factory=dict)

    @property
    def number(self) -> int:
        return int(_VERSION_PATTERN.fullmatch(self.path.rpartition("/")[2])[1])

    def write_table(self, df: DataFrame, name: str = "rows") -> DataFrame:
        df.write.parquet(f"{self.path}/{name}")
        self.schemas[name] = df.schema.jsonValue()
        return self.table(name)

    def table(self, name: str = "rows") -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(self.schemas[name])).parquet(
            f"{self.path}/{name}"
        )

    def write_document(self, name: str, content: Any) -> None:
        self.files.write_text(
            f"{self.path}/{name}.json", json.dumps(content, indent=2, default=str)
        )

    def document(self, name: str) -> Any:
        return json.loads(self.files.read_text(self._existing(f"{name}.json")))

    def write_arrays(self, name: str, arrays: Mapping[str, np.ndarray]) -> None:
        """Save driver-side arrays as ``.npz``. Writing a table would make several full copies in the driver JVM."""
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **arrays)
        self.files.write_bytes(f"{self.path}/{name}.npz", buffer.getvalue())

    def arrays(self, name: str) -> dict[str, np.ndarray]:
        with np.load(
            io.BytesIO(self.files.read_bytes(self._existing(f"{name}.npz")))
        ) as npz_file:
            return dict(npz_file)

    def _existing(self, name: str) -> str:
        path = f"{self.path}/{name}"
        if not self.files.exists(path):
            raise MissingOutputError(f"{path} is missing")
        return path


class Store:
    """Versioned outputs under ``root``, which may be on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self.files = HadoopFileSystem(spark, self.root)

    @contextmanager
    def publish(
        self, name: str, after: Version | None = None, **notes: Any
    ) -> Iterator[Version]:
        """Yield a new version and commit it if the block exits without an error.

        A single writer can pass the current version as ``after`` to avoid listing all versions.
        """
        number = 1 + (
            after.number
            if after
            else max((number for number, _ in self._folders(name)), default=0)
        )
        version = Version(
            self.spark,
            self.files,
            f"{self.root}/{name}/v{number:06d}-{uuid.uuid4().hex[:8]}",
            notes,
        )
        yield version
        metadata = {"notes": version.notes, "schemas": version.schemas}
        self.files.write_text(f"{version.path}/{_COMMIT_MARKER}", json.dumps(metadata))

    def history(self, name: str) -> Iterator[Version]:
        """Yield the committed versions of an output, newest first."""
        for _, version_dir in sorted(self._folders(name), reverse=True):
            if self.files.exists(f"{version_dir}/{_COMMIT_MARKER}"):
                metadata = json.loads(
                    self.files.read_text(f"{version_dir}/{_COMMIT_MARKER}")
                )
                yield Version(self.spark, self.files, version_dir, **metadata)

    def find(self, name: str) -> Version | None:
        return next(self.history(name), None)

    def latest(self, name: str) -> Version:
        version = self.find(name)
        if version is None:
            raise MissingOutputError(
                f"no finished '{name}' in {self.root}; run the job that writes it first"
            )
        return version

    def write_table(self, name: str, df: DataFrame, **notes: Any) -> DataFrame:
        """Save ``df`` as Parquet and return a DataFrame that reads the written files."""
        with self.publish(name, **notes) as version:
            return version.write_table(df)

    def table(self, name: str) -> DataFrame:
        return self.latest(name).table()

    def write_csv(self, name: str, df: DataFrame) -> None:
        with self.publish(name) as version:
            df.write.options(**_CSV_OPTIONS).csv(f"{version.path}/rows")

    def write_json_lines(self, name: str, df: DataFrame) -> None:
        with self.publish(name) as version:
            df.write.json(f"{version.path}/rows", ignoreNullFields=False)

    def write_document(self, name: str, content: Any) -> None:
        with self.publish(name) as version:
            version.write_document(name, content)

    def document(self, name: str) -> Any:
        return self.latest(name).document(name)

    def _folders(self, name: str) -> list[tuple[int, str]]:
        """List the number and path of every version, including uncommitted ones."""
        matches = map(
            _VERSION_PATTERN.fullmatch, self.files.names(f"{self.root}/{name}")
        )
        return [
            (int(match[1]), f"{self.root}/{name}/{match[0]}")
            for match in matches
            if match
        ]
