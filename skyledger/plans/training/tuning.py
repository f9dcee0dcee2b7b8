"""Tune the per-country regressors with adaptive hyperparameter search and trial pruning."""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skyledger.models.search import LogRange, OrdinalChoice, Study, Trial
from skyledger.models.series import RidgeSettings, fit_ridge, pack_series, unpack_series
from skyledger.operators.batches import sum_over_partitions
from skyledger.plans.series.daily import load_daily
from skyledger.plans.series.single import build_eligible_features
from skyledger.plans.training.per_country import (
    TEMPERATURE_CHANGE_SQL,
    HALF_LIVES,
    PENALTIES,
    REGRESSOR_TERMS,
)
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import local_table, nan_to_null
from skyledger.sources.workspace import Workspace

FOLDS = 3
EVALUATION_CACHE = "rated_settings"
# A half-life of None means no decay, so it sorts last.
SEARCH_SPACE = {
    "penalty": LogRange(min(PENALTIES), max(PENALTIES)),
    "half_life": OrdinalChoice(
        sorted(HALF_LIVES, key=lambda half_life: half_life or np.inf)
    ),
}


def fold_errors(
    countries: DataFrame, settings: Sequence[Mapping], folds: Sequence[int]
) -> np.ndarray:
    """Compute a ``settings x folds`` array of MAEs, averaged across countries, in a single pass.

    ``countries`` holds the packed series of ``REGRESSOR_TERMS`` and ``TEMPERATURE_CHANGE_SQL``. Only the
    requested walk-forward folds are fitted, and failed fits are excluded from the corresponding mean.
    """
    ridge_settings = [RidgeSettings(**setting) for setting in settings]

    def compute_fold_maes(samples: np.ndarray, fold: int) -> np.ndarray:
        test_size = len(samples) // (FOLDS + 1)
        test_start = len(samples) - (FOLDS + 1 - fold) * test_size
        train = samples[:test_start]
        test = samples[test_start : test_start + test_size]
        return abs(
            fit_ridge(train[:, :-1], train[:, -1], ridge_settings).predict(test[:, :-1])
            - test[:, -1]
        ).mean(axis=1)

    def evaluate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for samples in (
            samples for batch in batches for samples in unpack_series(batch)
        ):
            errors = np.column_stack(
                [compute_fold_maes(samples, fold) for fold in folds]
            )
            yield np.stack([np.nan_to_num(errors, posinf=0), np.isfinite(errors)])

    totals, counts = sum_over_partitions(
        countries.select("days"), evaluate_partition, (2, len(settings), len(folds))
    )
    return totals / np.where(counts > 0, counts, np.nan)


def make_cached_evaluator(
    workspace: Workspace,
) -> Callable[[Sequence[Mapping], Sequence[int]], np.ndarray]:
    """Return a memoized ``fold_errors`` over the eligible countries that saves its cache after each pass.

    A search is deterministic given its seed and these errors. When restarted or extended with more trials,
    it replays cached evaluations without running a Spark job and resumes at the first cache miss.
    """
    cached_errors = workspace.saved_progress(EVALUATION_CACHE) or {}
    load_series = cache(
        lambda: materialize(
            pack_series(
                build_eligible_features(load_daily(workspace)),
                [*REGRESSOR_TERMS, TEMPERATURE_CHANGE_SQL],
            )
        )
    )

    def evaluate(settings: Sequence[Mapping], folds: Sequence[int]) -> np.ndarray:
        cache_keys = [json.dumps([setting, list(folds)]) for setting in settings]
        if cache_misses := {
            key: setting
            for key, setting in zip(cache_keys, settings)
            if key not in cached_errors
        }:
            cached_errors.update(
                zip(
                    cache_misses,
                    fold_errors(
                        load_series(), list(cache_misses.values()), folds
                    ).tolist(),
                )
            )
            workspace.save_progress(EVALUATION_CACHE, cached_errors)
        return np.array([cached_errors[key] for key in cache_keys])

    return evaluate


def build_trial_table(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return one row per trial with the running minimum cross-validation MAE."""
    rows = [
        (
            trial_id,
            t.search_round,
            json.dumps(t.params),
            "pruned" if t.pruned else "complete",
            t.errors,
            t.error,
        )
        for trial_id, t in enumerate(trials)
    ]
    schema = "trial int, search_round int, params string, status string, fold_maes array<double>, cv_mae double"
    return nan_to_null(local_table(spark, rows, schema)).selectExpr(
        "*",
        "min(cv_mae) OVER (ORDER BY trial) AS best_so_far",
        "row_number() OVER (ORDER BY cv_mae NULLS LAST, trial) = 1 AS is_best",
    )


def fold_fits(trials: Sequence[Trial]) -> int:
    """Return the search cost as the number of model fits per country."""
    return sum(len(trial.errors) for trial in trials)


def compare_searches(
    spark: SparkSession, searches: Mapping[str, Sequence[Trial]]
) -> DataFrame:
    """Return one row per search with its cost and best trial."""
    best_trials = {
        name: min(trials, key=Trial.standing) for name, trials in searches.items()
    }
    rows = [
        (
            name,
            len(searches[name]),
            fold_fits(searches[name]),
            best.error,
            json.dumps(best.params),
        )
        for name, best in best_trials.items()
    ]
    return local_table(
        spark,
        rows,
        "search string, trials int, fold_fits int, best_cv_mae double, best_params string",
    )


def adaptive_parameter_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    trials: int = 50,
    round_size: int = 10,
) -> DataFrame:
    """Tune the per-country regressors with Parzen-estimator sampling, pruning poor trials after their early folds.

    Also saves the best parameters, parameter importances, and a random search baseline with the same
    fit budget. A search resumed or extended in the same output directory does not repeat completed fits.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    study = Study(SEARCH_SPACE, make_cached_evaluator(workspace), FOLDS)
    adaptive_trials = study.adaptive_search(trials, round_size)
    searches = {
        "adaptive": adaptive_trials,
        "random": study.random_search(fold_fits(adaptive_trials) // FOLDS),
    }

    importances_df = local_table(
        spark,
        study.importances(adaptive_trials).items(),
        "parameter string, importance double",
    )
    workspace.outputs.write_table("parameter_importances", importances_df)
    workspace.outputs.write_table(
        "adaptive_against_random", compare_searches(spark, searches)
    )
    workspace.outputs.write_document(
        "adaptive_best_parameters", min(adaptive_trials, key=Trial.standing).params
    )
    return workspace.save("adaptive_trials", build_trial_table(spark, adaptive_trials))
