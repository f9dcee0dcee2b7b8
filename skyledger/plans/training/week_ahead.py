"""Gradient-boosted trees for seven-day forecasts per country, with prediction intervals from held-out errors.

The horizon is a feature, so a single ensemble covers all seven days. Windows are based on calendar days,
and features use no data from after the forecast origin, which prevents leakage.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions import metrics
from skyledger.functions.calendar import cyclical_encoding_sql
from skyledger.models.trees import Examples, TreeModel, boosted_trees, steady
from skyledger.operators.quantiles import quantile, value_distribution
from skyledger.operators.splits import get_cutoff_dates
from skyledger.operators.timeseries import DAY_KEY
from skyledger.plans.series.daily import load_daily
from skyledger.plans.series.windows import FORECAST_DAYS
from skyledger.sources.schemas import TEMPERATURE
from skyledger.sources.scratch import materialize
from skyledger.sources.store import Version
from skyledger.sources.workspace import Workspace

WEEK_AHEAD_MODEL = "week_ahead_trees"
TREES = 40
DEPTH = 5
LEARNING_RATE = 0.1
COVERAGE = 0.9
# Date percentiles at which the calibration and test splits start.
SPLIT_START_PERCENTS = (70, 85)
# Temperature differences are clipped to this value so that sensor spikes do not distort training or forecasts.
MAX_TEMPERATURE_CHANGE = 10.0

_RELATIVE_FEATURES = [
    TEMPERATURE,
    "day_before",
    "three_day_mean",
    "month_median",
    "country_level",
]
FEATURES = [
    "horizon",
    *(f"{name} - usual" for name in _RELATIVE_FEATURES),
    *(
        f"latitude * {encoding}"
        for encoding in cyclical_encoding_sql(
            "season", "dayofyear(forecast_date)", 365
        ).values()
    ),
    *("latitude", "humidity", "pressure_mb", "wind_kph", "cloud"),
]


def forecast_origins(daily: DataFrame) -> DataFrame:
    """Return each day with a finite temperature, its point-in-time features and the following days' ``actuals``.

    ``usual`` is the trailing seven-day median, and ``country_level`` is the country's expanding mean.
    """
    country_window = Window.partitionBy("country").orderBy("day_number")
    mean = F.avg(TEMPERATURE)
    values = F.collect_list(TEMPERATURE)

    def over_day_range(aggregate: Column, start: int, end: int) -> Column:
        return aggregate.over(country_window.rangeBetween(start, end))

    window_columns = {
        "usual": F.sort_array(over_day_range(values, -6, 0)),
        "day_before": F.coalesce(over_day_range(mean, -1, -1), TEMPERATURE),
        "three_day_mean": over_day_range(mean, -2, 0),
        "month_median": F.sort_array(over_day_range(values, -29, 0)),
        "country_level": over_day_range(mean, Window.unboundedPreceding, 0),
        "actuals": F.array(
            *[
                over_day_range(mean, horizon, horizon)
                for horizon in range(1, FORECAST_DAYS + 1)
            ]
        ),
        "is_latest": F.lead("obs_date").over(country_window).isNull(),
    }
    valid_days = daily.filter(f"abs({TEMPERATURE}) < double('inf')").withColumn(
        "day_number", F.unix_date("obs_date")
    )
    medians = {name: _sorted_array_median(name) for name in ("usual", "month_median")}
    return (
        valid_days.withColumns(window_columns).withColumns(medians).drop("day_number")
    )


def _sorted_array_median(column: str) -> Column:
    """Return the median of a sorted array; ``percentile`` would build and sort a hash table per window frame."""
    return F.expr(
        f"{column}[(size({column}) - 1) div 2] / 2 + {column}[size({column}) div 2] / 2"
    )


def explode_horizons(origins: DataFrame) -> DataFrame:
    """Return one row per origin and ``horizon``, with its ``forecast_date`` and ``actual`` (null if unavailable)."""
    exploded = origins.selectExpr(
        "*", f"explode(sequence(1, {FORECAST_DAYS})) AS horizon"
    )
    target_exprs = [
        "date_add(obs_date, horizon) AS forecast_date",
        "actuals[horizon - 1] AS actual",
    ]
    return exploded.selectExpr("* EXCEPT (actuals)", *target_exprs)


def split_by_period(days: DataFrame, cutoffs: Sequence[date | None]) -> list[DataFrame]:
    """Split rows chronologically at ``cutoffs``, dropping forecasts that have no actual or span a cutoff."""

    def period_index(date_column: str) -> Column:
        return sum(
            (F.col(date_column) >= F.lit(cutoff)).cast("int") for cutoff in cutoffs
        )

    eligible = days.filter(
        F.col("actual").isNotNull()
        & (period_index("obs_date") == period_index("forecast_date"))
    )
    return [
        eligible.filter(period_index("obs_date") == index)
        for index in range(len(cutoffs) + 1)
    ]


def _clip_change_sql(change: str) -> str:
    return f"greatest(-{MAX_TEMPERATURE_CHANGE}D, least({change}, {MAX_TEMPERATURE_CHANGE}D))"


_CLIPPED_ANOMALY_SQL = _clip_change_sql(f"{TEMPERATURE} - usual")


def _aggregate_by_horizon(rows: DataFrame, aggregate: Column) -> list[float | None]:
    value_by_horizon = dict(rows.groupBy("horizon").agg(aggregate).collect())
    return [value_by_horizon.get(day + 1) for day in range(FORECAST_DAYS)]


def _lookup_by_horizon(values: Sequence[float | None]) -> Column:
    return F.element_at(F.lit(list(values)).cast("array<double>"), F.col("horizon"))


@dataclass(frozen=True)
class WeekAheadModel:
    """A baseline forecast, ``trees`` that predict the daily drift from it, and interval half-widths per horizon.

    The baseline is the seven-day median plus today's anomaly scaled by the ``persistence`` coefficient;
    trees would need many splits to approximate that product. Without training data the forecast falls
    back to the seven-day median, and a horizon without calibration data has no prediction interval.
    """

    persistence: Sequence[float | None]
    margins: Sequence[float | None] = (None,) * FORECAST_DAYS
    trees: TreeModel | None = None

    @classmethod
    def fit(cls, estimator: GBTRegressor, train: DataFrame) -> "WeekAheadModel":
        slope = f"try_divide(sum({_CLIPPED_ANOMALY_SQL} * {_clip_change_sql('actual - usual')}), sum(pow({_CLIPPED_ANOMALY_SQL}, 2)))"
        baseline_model = cls(_aggregate_by_horizon(train, F.expr(steady(slope))))
        if set(baseline_model.persistence) == {None}:
            return baseline_model
        # Weighting by the squared horizon makes the squared drift error equal the squared temperature error.
        drift = F.expr(steady(f"{_clip_change_sql('actual - first_guess')} / horizon"))
        weight = F.pow("horizon", 2)
        training_columns = {
            "row_id": F.xxhash64(*DAY_KEY, "horizon"),
            "drift": drift,
            "weight": weight,
        }
        labelled = baseline_model.predict(train).withColumns(training_columns)
        examples = Examples.lay_out(
            labelled, list(map(steady, FEATURES)), "drift", keep=["weight"]
        )
        return replace(
            baseline_model,
            trees=TreeModel.fit(estimator.copy().setWeightCol("weight"), examples),
        )

    def calibrated(self, held_out: DataFrame, coverage: float) -> "WeekAheadModel":
        """Return a copy whose margins are the ``coverage`` quantile of the absolute errors on ``held_out``."""
        errors = value_distribution(
            self.predict(held_out), F.expr("abs(predicted - actual)"), ["horizon"]
        )
        return replace(self, margins=_aggregate_by_horizon(errors, quantile(coverage)))

    def predict(self, days: DataFrame) -> DataFrame:
        """Add ``first_guess`` (the baseline), ``predicted`` and ``margin`` to rows from ``explode_horizons``."""
        baseline = F.col("usual") + F.coalesce(
            _lookup_by_horizon(self.persistence), F.lit(0)
        ) * F.expr(_CLIPPED_ANOMALY_SQL)
        with_drift = (
            self.trees.predict(days, "drift")
            if self.trees
            else days.withColumn("drift", F.lit(0.0))
        )
        forecast_columns = {
            "first_guess": baseline,
            "predicted": baseline + F.expr("drift * horizon"),
        }
        return with_drift.withColumns(
            {**forecast_columns, "margin": _lookup_by_horizon(self.margins)}
        ).drop("drift")

    def save(self, bundle: Version) -> None:
        if self.trees:
            self.trees.save(bundle)
        bundle.write_document("forecaster", vars(self) | {"trees": bool(self.trees)})

    @classmethod
    def load(cls, bundle: Version) -> "WeekAheadModel":
        params = bundle.document("forecaster")
        return cls(
            params["persistence"],
            params["margins"],
            TreeModel.load(bundle) if params["trees"] else None,
        )


def errors_by_horizon(forecasts: DataFrame) -> DataFrame:
    """Compute error metrics, interval coverage and the MAE of three baselines for each horizon."""
    return forecasts.groupBy("horizon", "margin").agg(
        F.count("*").alias("test_rows"),
        metrics.mae(),
        metrics.rmse(),
        metrics.mae(TEMPERATURE).alias("naive_mae"),
        metrics.mae("usual").alias("usual_mae"),
        metrics.mae("first_guess").alias("first_guess_mae"),
        F.expr("100 * avg(int(abs(predicted - actual) <= margin)) AS covered_pct"),
    )


def train_week_ahead_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    trees: int = TREES,
    depth: int = DEPTH,
    learning_rate: float = LEARNING_RATE,
    coverage: float = COVERAGE,
) -> DataFrame:
    """Train and save the seven-day forecast model for all countries, and return its test errors by horizon.

    The data is split chronologically into training, interval calibration and test sets.
    """
    if not 0 < coverage <= 1:
        raise ValueError("coverage must be above 0 and at most 1")
    errors, _ = _train(
        Workspace(spark, data_dir, output_dir), trees, depth, learning_rate, coverage
    )
    return errors


def _train(
    workspace: Workspace,
    trees: int = TREES,
    depth: int = DEPTH,
    learning_rate: float = LEARNING_RATE,
    coverage: float = COVERAGE,
) -> tuple[DataFrame, DataFrame]:
    """Train and publish the model; return its errors by horizon and the materialized ``forecast_origins``."""
    origins = materialize(forecast_origins(load_daily(workspace)))
    train, calibration, test = split_by_period(
        explode_horizons(origins),
        get_cutoff_dates(origins, "obs_date", SPLIT_START_PERCENTS),
    )
    model = WeekAheadModel.fit(
        boosted_trees(trees, depth, learning_rate), train
    ).calibrated(calibration, coverage)
    with workspace.publish_model(WEEK_AHEAD_MODEL) as bundle:
        model.save(bundle)
    return (
        workspace.save("week_ahead_errors", errors_by_horizon(model.predict(test))),
        origins,
    )


def week_ahead_outlook(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast the seven days after each country's latest temperature, with prediction intervals.

    Uses the saved model. If it has to be trained first, the forecast origins from training are reused.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    train_outputs = []
    model = WeekAheadModel.load(
        workspace.saved_model(
            WEEK_AHEAD_MODEL, lambda *_: train_outputs.extend(_train(workspace))
        )
    )
    origins = (
        train_outputs[-1] if train_outputs else forecast_origins(load_daily(workspace))
    )
    forecasts = model.predict(explode_horizons(origins.filter("is_latest")))
    interval_exprs = ["predicted - margin AS lower", "predicted + margin AS upper"]
    return forecasts.selectExpr(
        "country", "horizon", "forecast_date", "predicted", *interval_exprs
    )
