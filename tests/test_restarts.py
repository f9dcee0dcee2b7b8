"""Tests for resuming long-running jobs after an interruption."""

from pathlib import Path

from skyledger.plans.training import stages
from skyledger.sources.store import Store
from tests.comparing import expected_rows, collect_rows
from tests.tables import write_test_tables


def test_interrupted_training_resumes_and_skips_completed_stages(spark, awkward_dir):
    prepared_count, window_count = (
        expected_rows(name, awkward_dir).num_rows
        for name in ("prepare_observations", "hybrid_training_windows")
    )
    assert collect_rows(stages.staged_training_run(spark, awkward_dir)) == [
        (1, "prepare", "ran", prepared_count),
        (1, "train", "not_reached", 0),
        (1, "evaluate", "not_reached", 0),
        (2, "prepare", "skipped", prepared_count),
        (2, "train", "ran", window_count),
        (2, "evaluate", "ran", 8),
        (3, "prepare", "skipped", prepared_count),
        (3, "train", "skipped", window_count),
        (3, "evaluate", "skipped", 8),
    ]


def test_changed_input_or_corrupt_output_reruns_stage_and_downstream_stages(
    spark, tmp_path, monkeypatch
):
    def make_stub_stage(name):
        return stages.Stage(
            name,
            lambda session, _, output_dir, **__: Store(session, output_dir).write_table(
                name, session.range(2)
            ),
            (name,),
        )

    def run_stages(**training_options):
        report_df = stages.run_training_stages(
            spark, data_dir, tmp_path, training=training_options
        )
        return [row.stage for row in report_df.filter("outcome = 'ran'").collect()]

    monkeypatch.setattr(
        stages, "STAGES", [make_stub_stage(stage.name) for stage in stages.STAGES]
    )
    data_dir = write_test_tables(spark, tmp_path / "data", observations=[{}])
    assert run_stages() == ["prepare", "train", "evaluate"]
    assert run_stages() == []
    assert run_stages(penalties=(1.0,)) == ["train", "evaluate"]
    assert run_stages(penalties=(1.0,)) == []

    next(
        Path(Store(spark, tmp_path).latest("train").path).rglob("*.parquet")
    ).write_bytes(b"")
    assert run_stages(penalties=(1.0,)) == ["train", "evaluate"]
    write_test_tables(spark, tmp_path / "data", observations=[{}, {}])
    assert run_stages(penalties=(1.0,)) == ["prepare", "train", "evaluate"]
