"""Hybrid forecaster: predicts seven days of temperature from location, country and two weeks of other weather data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import metrics
from skyledger.functions.columns import double_array
from skyledger.models.forecasters import HybridForecaster
from skyledger.operators.joins import lookup_join
from skyledger.operators.scaling import Scaler
from skyledger.operators.splits import SEED, TRAIN_VALIDATION_TEST, sample_rows
from skyledger.plans.series.windows import (
    FORECAST_DAYS,
    HYBRID_STATIC_FEATURES,
    HYBRID_WINDOWS,
    assign_country_ids,
    hybrid_windows,
    load_prepared,
    load_resampled,
)
from skyledger.plans.training.reports import explode_windows, window_scores
from skyledger.session import run_concurrently
from skyledger.sources.scratch import materialize
from skyledger.sources.store import Version
from skyledger.sources.workspace import Workspace

HYBRID_MODEL = "hybrid_forecaster"
WINDOW_RESULT = ["country", "window_start", "split", "targets"]
SAMPLED_PAIRS = 10_000

# Regularise weather features strongly, because user-supplied scenarios can fall outside the training distribution.
PENALTIES = (1.0, 3.0, 10.0)

# Shrink each country's offset towards zero, as if it had this many extra windows with zero residuals.
_OFFSET_SHRINKAGE_WINDOWS = 10
_ADD_OFFSET_SQL = "transform(predicted, day -> day + offset) AS predicted"


@dataclass(frozen=True)
class SavedHybrid:
    """A regression model shared by all countries, with a lookup table of country codes and offsets."""

    forecaster: HybridForecaster
    countries: DataFrame
    fallback_country: str | None
    seed: int

    @classmethod
    def load(cls, bundle: Version) -> "SavedHybrid":
        forecaster = HybridForecaster.load(bundle)
        run_metadata = bundle.document("run")
        return cls(
            forecaster,
            bundle.table("countries"),
            run_metadata["fallback_country"],
            run_metadata["parameters"]["seed"],
        )

    def predict(
        self, windows: DataFrame, passthrough_cols: Sequence[str], row_key: str
    ) -> DataFrame:
        """Return ``passthrough_cols``, ``model_country`` and ``predicted``; unknown countries use the fallback."""
        offsets = self.countries.selectExpr(
            "country", "country AS model_country", "offset"
        )
        fallback_row = offsets.filter(
            F.col("country") == F.lit(self.fallback_country)
        ).first()
        defaults = {
            "model_country": self.fallback_country,
            "offset": fallback_row.offset if fallback_row else 0.0,
        }
        base_predictions = self.forecaster.predict(
            windows, list(dict.fromkeys([*passthrough_cols, "country"]))
        )
        coalesced_cols = {
            name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()
        }
        joined_df = lookup_join(
            base_predictions, offsets, ["country"], row_key
        ).withColumns(coalesced_cols)
        return joined_df.selectExpr(*passthrough_cols, "model_country", _ADD_OFFSET_SQL)


def load_hybrid(workspace: Workspace) -> SavedHybrid:
    return SavedHybrid.load(
        workspace.saved_model(HYBRID_MODEL, train_hybrid_forecaster)
    )


def compute_country_offsets(
    base_predictions: DataFrame, country_codes: DataFrame
) -> DataFrame:
    """Add each country's ``offset``: the shared model's mean training residual, shrunk towards zero."""
    offset_sql = f"sum(actual - predicted) / (count(*) + {_OFFSET_SHRINKAGE_WINDOWS * FORECAST_DAYS}) AS offset"
    offsets = (
        explode_windows(base_predictions.filter("split = 'train'"))
        .groupBy("country")
        .agg(F.expr(offset_sql))
    )
    return country_codes.join(offsets, "country", "left").fillna({"offset": 0.0})


def largest_country(readings: DataFrame) -> str | None:
    """Return the country with the most readings, breaking ties by name."""
    country_counts = readings.filter("country IS NOT NULL").groupBy("country").count()
    top_row = country_counts.orderBy(F.desc("count"), "country").first()
    return top_row.country if top_row else None


def errors_by_horizon(daily_predictions: DataFrame) -> DataFrame:
    """Compute error metrics per forecast horizon, with horizon 0 holding the overall metrics."""
    scores = (
        daily_predictions.withColumn("horizon", F.expr("explode(array(horizon, 0))"))
        .groupBy("horizon")
        .agg(
            F.count("*").alias("n"),
            metrics.mae(),
            metrics.rmse(),
            metrics.shifted_mape(),
        )
    )
    horizons = daily_predictions.sparkSession.range(
        FORECAST_DAYS + 1, numPartitions=1
    ).selectExpr("int(id) AS horizon")
    window_count_sql = (
        f"coalesce(n div IF(horizon = 0, {FORECAST_DAYS}, 1), 0) AS test_windows"
    )
    return horizons.join(scores, "horizon", "left").selectExpr(
        "horizon", window_count_sql, "mae", "rmse", "mape"
    )


def train_hybrid_forecaster(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_name: str = "hybrid",
    penalties: Sequence[float] = PENALTIES,
    seed: int = SEED,
) -> DataFrame:
    """Fit and save the hybrid forecaster, and return each window's split, targets and forecast."""
    predictions, _ = _train(
        Workspace(spark, data_dir, output_dir), run_name, penalties, seed
    )
    return predictions


def _train(
    workspace: Workspace,
    run_name: str = "hybrid",
    penalties: Sequence[float] = PENALTIES,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Train and publish the model, and return predictions for all windows along with the resampled daily series."""
    prepared_df = load_prepared(workspace, HYBRID_WINDOWS)
    resampled_df = load_resampled(workspace, HYBRID_WINDOWS, prepared_df)
    split_df = HYBRID_WINDOWS.split_randomly(resampled_df, TRAIN_VALIDATION_TEST, seed)
    dynamic_scaler, static_scaler, country_codes, fallback_country = run_concurrently(
        workspace.spark,
        lambda: HYBRID_WINDOWS.fit_scaler(split_df),
        lambda: Scaler.fit(split_df.filter("split = 'train'"), HYBRID_STATIC_FEATURES),
        lambda: assign_country_ids(resampled_df),
        lambda: largest_country(prepared_df),
    )
    steps = HYBRID_WINDOWS.steps(
        split_df, [double_array(HYBRID_STATIC_FEATURES).alias("statics"), "split"]
    )
    estimator = HybridForecaster(
        {"dynamic": dynamic_scaler, "static": static_scaler},
        HYBRID_WINDOWS.input_days,
        FORECAST_DAYS,
    )
    forecaster = estimator.fit(steps, penalties, HYBRID_WINDOWS.assemble)
    base_predictions = materialize(
        forecaster.predict(steps, WINDOW_RESULT, HYBRID_WINDOWS.assemble)
    )

    with workspace.publish_model(HYBRID_MODEL) as bundle:
        forecaster.save(bundle)
        countries = bundle.write_table(
            compute_country_offsets(base_predictions, country_codes), "countries"
        )
        adjusted_predictions = base_predictions.join(countries, "country").selectExpr(
            *WINDOW_RESULT, _ADD_OFFSET_SQL
        )
        predictions = workspace.save("hybrid_predictions", adjusted_predictions)
        run_metadata = {
            "name": run_name,
            "parameters": {"penalties": list(penalties), "seed": seed},
            "chosen_penalties": forecaster.penalties,
            "fallback_country": fallback_country,
            "errors": window_scores(predictions.filter("split != 'test'")),
        }
        bundle.write_document("run", run_metadata)
    return predictions, resampled_df


def _load_model_and_daily_series(workspace: Workspace) -> tuple[SavedHybrid, DataFrame]:
    """Load the model and daily series, reusing the series from training if the model has to be trained first."""
    training_outputs = []
    model = SavedHybrid.load(
        workspace.saved_model(
            HYBRID_MODEL, lambda *_: training_outputs.extend(_train(workspace))
        )
    )
    return model, (
        training_outputs[-1]
        if training_outputs
        else load_resampled(workspace, HYBRID_WINDOWS)
    )


def evaluate_saved_forecaster(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the saved hybrid forecaster on its test windows, overall and per forecast horizon."""
    workspace = Workspace(spark, data_dir, output_dir)
    model, resampled_df = _load_model_and_daily_series(workspace)
    known_country_series = resampled_df.join(model.countries, "country", "left_semi")
    windows = hybrid_windows(
        HYBRID_WINDOWS.split_randomly(
            known_country_series, TRAIN_VALIDATION_TEST, model.seed
        ),
        ["split"],
    )
    forecasts = model.predict(
        windows.filter("split = 'test'"),
        ["country", "window_start", "targets"],
        "window_start",
    )
    daily_predictions = explode_windows(materialize(forecasts.drop("model_country")))

    report = workspace.save("hybrid_evaluation", errors_by_horizon(daily_predictions))
    workspace.outputs.write_json_lines("hybrid_metrics", report)
    workspace.outputs.write_csv(
        "hybrid_sample",
        sample_rows(
            daily_predictions, ["country", "window_start", "horizon"], SAMPLED_PAIRS
        ),
    )
    return report
