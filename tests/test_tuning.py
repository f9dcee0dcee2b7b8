"""Tests for adaptive hyperparameter search on synthetic objectives and the per-country regressors."""

import json

import numpy as np
import pytest

from skyledger.models.search import LogRange, OrdinalChoice, Study
from skyledger.models.series import RidgeSettings
from skyledger.plans.series.daily import load_daily
from skyledger.plans.series.single import build_eligible_features
from skyledger.plans.training import tuning
from skyledger.plans.training.per_country import (
    hyperparameter_search,
    compute_walk_forward_errors,
)
from skyledger.plans.training.tuning import adaptive_parameter_search, fold_fits
from skyledger.sources.store import Store
from skyledger.sources.workspace import Workspace
from tests.tables import write_test_tables

SEARCH_SPACE = {
    "strong": LogRange(1e-3, 1e2),
    "weak": OrdinalChoice(range(10)),
    "idle": LogRange(1, 10),
}


def bowl(settings, folds):
    losses = [
        (np.log10(params["strong"]) - 1) ** 2 + (params["weak"] - 3) ** 2 / 20
        for params in settings
    ]
    return np.add.outer(losses, folds)


def best_trial_error(trials):
    return min(trial.error for trial in trials if not trial.pruned)


def test_adaptive_search_beats_random_search_at_equal_budget():
    wins = 0
    for seed in range(30):
        study = Study(SEARCH_SPACE, bowl, 3, seed)
        adaptive_trials = study.adaptive_search(50, 10)
        wins += best_trial_error(adaptive_trials) < best_trial_error(
            study.random_search(fold_fits(adaptive_trials) // 3)
        )
    assert wins >= 24


def test_pruned_trial_skips_remaining_folds():
    calls = []
    adaptive_trials = Study(
        SEARCH_SPACE, lambda *args: calls.append(args) or bowl(*args), 3
    ).adaptive_search(45, 10)
    fits = [
        (str(params), fold)
        for settings, folds in calls
        for params in settings
        for fold in folds
    ]
    assert sorted(fits) == sorted(
        (str(t.params), fold + 1)
        for t in adaptive_trials
        for fold in range(len(t.errors))
    )
    assert len(set(fits)) == len(fits) < 3 * 45 and len(calls) <= 1 + 4 * 3
    assert [t.params for t in adaptive_trials] == [
        t.params for t in Study(SEARCH_SPACE, bowl, 3).adaptive_search(45, 10)
    ]


def test_parameter_importances_reflect_effect_on_error():
    study = Study(SEARCH_SPACE, bowl, 3)
    importances = study.importances(study.adaptive_search(50, 10))
    assert list(importances) == ["strong", "weak", "idle"] and sum(
        importances.values()
    ) == pytest.approx(1)
    assert importances["strong"] > 0.9 and importances["idle"] < 0.01


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return Store(spark, tmp_path_factory.mktemp("tuning"))


@pytest.fixture(scope="module")
def trials(spark, data_dir, store):
    return (
        adaptive_parameter_search(spark, data_dir, store.root)
        .orderBy("trial")
        .collect()
    )


def test_trial_is_pruned_at_first_fold_above_median_of_prior_rounds(trials):
    assert [(trial.trial, trial.search_round) for trial in trials] == [
        (n, n // 10) for n in range(50)
    ]
    assert {trial.status for trial in trials} == {"complete", "pruned"}
    for trial in trials:
        prior_maes = [
            t.fold_maes
            for t in trials
            if t.search_round < trial.search_round and t.status == "complete"
        ]
        thresholds = np.median(prior_maes, axis=0)[:2] if prior_maes else []
        folds_above_median = [
            fold
            for fold, (mae, threshold) in enumerate(zip(trial.fold_maes, thresholds), 1)
            if mae > threshold
        ]
        expected = (
            ("pruned", folds_above_median[0], None)
            if folds_above_median
            else ("complete", 3, pytest.approx(np.mean(trial.fold_maes)))
        )
        assert (trial.status, len(trial.fold_maes), trial.cv_mae) == expected
    errors = [trial.cv_mae or np.inf for trial in trials]
    assert [trial.best_so_far for trial in trials] == list(
        np.minimum.accumulate(errors)
    )
    assert [trial.trial for trial in trials if trial.is_best] == [np.argmin(errors)]


def test_fold_errors_match_walk_forward_validation(spark, data_dir, trials):
    settings = [RidgeSettings(**json.loads(trial.params)) for trial in trials]
    errors_pdf = compute_walk_forward_errors(
        build_eligible_features(load_daily(Workspace(spark, data_dir))), settings, 3
    ).toPandas()
    mean_maes = np.array(
        [
            np.mean(list(fold_pdf.maes), axis=0)
            for _, fold_pdf in errors_pdf.groupby("fold")
        ]
    )
    for trial in trials:
        assert trial.fold_maes == pytest.approx(
            mean_maes[: len(trial.fold_maes), trial.trial], rel=1e-8
        )


def test_best_params_are_saved_and_competitive_with_random_search(
    spark, data_dir, store, trials
):
    (best_trial,) = (trial for trial in trials if trial.is_best)
    assert store.document("adaptive_best_parameters") == json.loads(best_trial.params)
    assert (
        best_trial.cv_mae
        <= 1.01 * hyperparameter_search(spark, data_dir).where("is_best").first().cv_mae
    )
    adaptive_row, random_row = (
        store.table("adaptive_against_random").orderBy("search").collect()
    )
    assert (
        adaptive_row.best_cv_mae == best_trial.cv_mae
        and 0 <= adaptive_row.fold_fits - random_row.fold_fits < 3
    )
    assert sum(
        dict(store.table("parameter_importances").collect()).values()
    ) == pytest.approx(1)


def test_resumed_search_reuses_completed_fits_until_inputs_change(
    spark, data_dir, trials, tmp_path, monkeypatch
):
    calls, original_fold_errors, max_calls = [], tuning.fold_errors, 3

    def spy_fold_errors(countries, settings, folds):
        if len(calls) == max_calls:
            raise RuntimeError("stopped")
        calls.append([(str(params), *folds) for params in settings])
        return original_fold_errors(countries, settings, folds)

    monkeypatch.setattr(tuning, "fold_errors", spy_fold_errors)
    with pytest.raises(RuntimeError, match="stopped"):
        adaptive_parameter_search(spark, data_dir, tmp_path, trials=30)
    max_calls = None
    assert (
        adaptive_parameter_search(spark, data_dir, tmp_path).orderBy("trial").collect()
        == trials
    )
    fits = [fit for call in calls for fit in call]
    assert len(fits) == len(set(fits))

    empty_data_dir = write_test_tables(
        spark, tmp_path / "other", observations=[], country_fixes=[]
    )
    assert (
        adaptive_parameter_search(spark, empty_data_dir, tmp_path, trials=1)
        .first()
        .cv_mae
        is None
    )


def test_cv_mae_is_null_without_eligible_countries(spark, tmp_path):
    data_dir = write_test_tables(spark, tmp_path, observations=[], country_fixes=[])
    results = adaptive_parameter_search(
        spark, data_dir, trials=3, round_size=2
    ).collect()
    assert [trial.cv_mae for trial in results] == [None] * 3
