"""Run the prepare, train and evaluate stages as a single resumable pipeline."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.preparation.cleaning import prepare_observations
from skyledger.plans.training.hybrid import (
    HYBRID_MODEL,
    evaluate_saved_forecaster,
    train_hybrid_forecaster,
)
from skyledger.sources.store import Store
from skyledger.sources.tables import local_table
from skyledger.sources.workspace import Workspace


@dataclass(frozen=True)
class Stage:
    """A pipeline job and the names of its outputs. The first output must be its result table."""

    name: str
    job: Callable[..., DataFrame]
    outputs: tuple[str, ...]


STAGES = (
    Stage(
        "prepare",
        prepare_observations,
        ("prepared_observations", "preparation_statistics"),
    ),
    Stage("train", train_hybrid_forecaster, ("hybrid_predictions", HYBRID_MODEL)),
    Stage(
        "evaluate",
        evaluate_saved_forecaster,
        ("hybrid_evaluation", "hybrid_metrics", "hybrid_sample"),
    ),
)
_REPORT_SCHEMA = "stage string, outcome string, stored_rows bigint"


def run_stale_stages(
    workspace: Workspace, parameters: dict[str, dict], stop_after: str | None = None
) -> list[tuple[str, str, int]]:
    """Run out-of-date stages and return each stage's name, outcome and stored row count.

    A completed stage writes a checkpoint of its inputs, parameters and outputs, and is skipped while
    all three still match. Its outputs are the next stage's inputs, so a rerun cascades downstream.
    """
    store = workspace.outputs
    inputs = {"observations": workspace.fingerprint("observations")}
    outcomes = {}
    for stage in STAGES:
        stage_params = json.loads(json.dumps(parameters.get(stage.name, {})))
        state = {
            "inputs": inputs,
            "parameters": stage_params,
            "outputs": _stored(store, stage),
        }
        checkpoint_name = f"{stage.name}_stage"
        if store.find(checkpoint_name) and store.document(checkpoint_name) == state:
            outcomes[stage.name] = "skipped"
        else:
            stage.job(workspace.spark, workspace.data_dir, store.root, **stage_params)
            state["outputs"] = _stored(store, stage)
            store.write_document(checkpoint_name, state)
            outcomes[stage.name] = "ran"
        inputs = {**inputs, **state["outputs"]}
        if stage.name == stop_after:
            break
    return [
        (
            stage.name,
            outcomes.get(stage.name, "not_reached"),
            _count_stored_rows(store, stage),
        )
        for stage in STAGES
    ]


def _stored(store: Store, stage: Stage) -> dict[str, Any]:
    """Fingerprint each output by version path, file count and size in bytes to detect missing data."""
    versions = {name: store.find(name) for name in stage.outputs}
    return {
        name: version and [version.path, *store.files.extent(version.path)]
        for name, version in versions.items()
    }


def _count_stored_rows(store: Store, stage: Stage) -> int:
    result_version = store.find(stage.outputs[0])
    return result_version.table().count() if result_version else 0


def run_training_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    training: dict[str, Any] | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Bring the hybrid forecaster up to date, running only the stages whose inputs or parameters changed.

    ``training`` holds parameters for ``train_hybrid_forecaster``.
    """
    report = run_stale_stages(
        Workspace(spark, data_dir, output_dir), {"train": training or {}}, stop_after
    )
    return local_table(spark, report, _REPORT_SCHEMA)


def staged_training_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a restart in a new directory: stop after the prepare stage, resume, then rerun with no changes."""
    with Workspace(spark, data_dir, output_dir).outputs.publish(
        "restart_rehearsal"
    ) as version:
        report = [
            (run_no, *row)
            for run_no, stop_after in enumerate(["prepare", None, None], start=1)
            for row in run_stale_stages(
                Workspace(spark, data_dir, version.path), {}, stop_after
            )
        ]
    return local_table(spark, report, f"run_no int, {_REPORT_SCHEMA}")
