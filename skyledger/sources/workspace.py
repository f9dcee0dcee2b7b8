"""Manage a job's input and output locations."""

import hashlib
from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.files import fingerprint
from skyledger.sources.scratch import scratch_path, session_folder
from skyledger.sources.store import Store, Version
from skyledger.sources.tables import read_table, table_path


class Workspace:
    """Access to the input tables in ``data_dir`` and the outputs in ``output_dir``.

    Jobs with the same ``output_dir`` share tables and models through it. Without one, a run is
    self-contained: tables are written to a new directory under ``spark.checkpoint.dir``, and
    models are trained on first use and cached for the rest of the Spark application.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = str(data_dir)
        self.output_dir = output_dir
        self._sources_read: set[str] = set()

    @cached_property
    def outputs(self) -> Store:
        return Store(self.spark, self.output_dir or scratch_path(self.spark, "outputs"))

    @cached_property
    def models(self) -> Store:
        if self.output_dir:
            return self.outputs
        data_dir_hash = hashlib.sha256(self.data_dir.encode()).hexdigest()[:16]
        return Store(self.spark, f"{session_folder(self.spark)}/models-{data_dir_hash}")

    def source(self, name: str) -> DataFrame:
        self._sources_read.add(name)
        return read_table(self.spark, self.data_dir, name)

    def fingerprint(self, source: str) -> str:
        return fingerprint(self.spark, table_path(self.data_dir, source))

    def save(self, name: str, df: DataFrame, **settings: object) -> DataFrame:
        """Save a table for reuse by later jobs, recording its input fingerprints and ``settings``."""
        return self.outputs.write_table(
            name, df, made_from=self.provenance() if self.output_dir else {}, **settings
        )

    def saved(self, name: str, **settings: object) -> DataFrame | None:
        """Load the table saved with these ``settings``, or return None if it is missing or its inputs have changed."""
        version = self._current(self.outputs, name) if self.output_dir else None
        return (
            version.table()
            if version and settings.items() <= version.notes.items()
            else None
        )

    def save_progress(self, name: str, content: Any) -> None:
        """Save progress as JSON so that a later run with the same ``output_dir`` and inputs can resume."""
        if self.output_dir:
            with self.outputs.publish(name, made_from=self.provenance()) as version:
                version.write_document(name, content)

    def saved_progress(self, name: str) -> Any:
        version = self._current(self.outputs, name) if self.output_dir else None
        return version and version.document(name)

    def publish_model(self, name: str) -> AbstractContextManager[Version]:
        return self.models.publish(name, made_from=self.provenance())

    def saved_model(
        self, name: str, train_fn: Callable[[SparkSession, str], object]
    ) -> Version:
        """Return the latest version of model ``name``. With an ``output_dir``, a missing model is an error."""
        if not self.output_dir and not self._current(self.models, name):
            train_fn(self.spark, self.data_dir)
        return self.models.latest(name)

    def provenance(self) -> dict[str, str]:
        """Return the fingerprint of every input table that this job has used so far."""
        return {
            source: self.fingerprint(source) for source in sorted(self._sources_read)
        }

    def _current(self, store: Store, name: str) -> Version | None:
        version = store.find(name)
        provenance = version.notes.get("made_from") if version else None
        if not provenance or any(
            self.fingerprint(source) != expected
            for source, expected in provenance.items()
        ):
            return None
        self._sources_read.update(provenance)
        return version
