"""Seven-day forecasters: one ridge regression per forecast day on features derived from an input window.

A single pass over the windows fits all days and evaluates all candidate penalties on the validation split.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from skyledger.functions.columns import existing_columns
from skyledger.models.linear import aggregate_moments
from skyledger.operators.batches import to_lists, to_tensor
from skyledger.operators.scaling import Scaler, damp
from skyledger.sources.schemas import TEMPERATURE
from skyledger.sources.store import Version

# Candidate ridge penalties per training window; the first is used when the validation split is empty.
PENALTIES = (0.01, 0.001, 0.1, 1.0)

_ANOMALY_SCALE_CELSIUS = 3.0
# Many windows share a location or date, so these features are scaled down to regularise them more strongly.
_CONTEXT_FEATURE_SCALE = 0.1

Assembler = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def compute_temperature_anomalies(
    temperatures: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the standardised daily anomalies and their baseline, the median of the window's last week."""
    baseline = np.median(temperatures[:, -7:], axis=1, keepdims=True)
    return damp((temperatures - baseline) / _ANOMALY_SCALE_CELSIUS), baseline


@dataclass(frozen=True)
class WindowForecaster(ABC):
    """Base class for forecasters. ``scalers['dynamic']`` names and standardises the daily features in ``inputs``.

    Accepts either prebuilt windows or rows that ``assemble`` turns into windows inside each task.
    """

    scalers: dict[str, Scaler]
    input_days: int
    target_days: int
    weights: np.ndarray | None = None
    penalties: list[float] | None = None

    @abstractmethod
    def design(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray | float]:
        """Return the design matrix, with one row per window, and the baseline added to the regression output."""

    def fit(
        self,
        windows: DataFrame,
        penalties: Sequence[float] = PENALTIES,
        assemble: Assembler = iter,
    ) -> Self:
        """Fit on the 'train' split, selecting each day's penalty by the lowest MSE on the 'validation' split."""

        def stack_features_and_targets(batch: pa.RecordBatch) -> np.ndarray:
            features, baseline = self.design(batch)
            return np.hstack(
                [features, to_tensor(batch["targets"], self.target_days) - baseline]
            )

        train, validation = aggregate_moments(
            windows,
            stack_features_and_targets,
            self._width(),
            self.target_days,
            "split",
            ["train", "validation"],
            assemble,
        ).values()
        candidates = np.stack(
            [train.ridge(penalty * max(train.rows, 1)) for penalty in penalties]
        )
        best_indices = np.argmin(
            [validation.mean_squared_error(candidate) for candidate in candidates],
            axis=0,
        )
        weights = np.column_stack(
            [candidates[idx, :, day] for day, idx in enumerate(best_indices)]
        )
        return replace(
            self, weights=weights, penalties=[penalties[idx] for idx in best_indices]
        )

    def predict(
        self, windows: DataFrame, keep: Sequence[str], assemble: Assembler = iter
    ) -> DataFrame:
        """Return the ``keep`` columns and ``predicted``, an array of forecast temperatures."""
        keep = list(keep)

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in assemble(batches):
                features, baseline = self.design(batch)
                predicted = baseline + self.weights[0] + features @ self.weights[1:]
                yield batch.select(keep).append_column("predicted", to_lists(predicted))

        schema = StructType(
            [
                *windows.select(*keep).schema,
                StructField("predicted", ArrayType(DoubleType())),
            ]
        )
        required_cols = dict.fromkeys(
            [
                *keep,
                *existing_columns(windows, ["inputs", "statics", "step", "targets"]),
            ]
        )
        return windows.select(*required_cols).mapInArrow(predict_batches, schema)

    def save(self, bundle: Version) -> None:
        bundle.write_document(
            "scalers", {group: vars(scaler) for group, scaler in self.scalers.items()}
        )
        days = [
            {"penalty": penalty, "weights": weights}
            for penalty, weights in zip(self.penalties, self.weights.T.tolist())
        ]
        bundle.write_document(
            "model", {"input_days": self.input_days, "forecast_days": days}
        )

    @classmethod
    def load(cls, bundle: Version) -> Self:
        scalers = {
            group: Scaler(**fields)
            for group, fields in bundle.document("scalers").items()
        }
        model = bundle.document("model")
        days = model["forecast_days"]
        weights = np.column_stack([day["weights"] for day in days])
        return cls(
            scalers,
            model["input_days"],
            len(days),
            weights,
            [day["penalty"] for day in days],
        )

    def _days(self, batch: pa.RecordBatch) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return the raw ``windows x days`` arrays keyed by feature name, and the standardised, undamped tensor."""
        scaler = self.scalers["dynamic"]
        inputs = to_tensor(batch["inputs"], self.input_days, len(scaler.features))
        inputs_by_feature = dict(zip(scaler.features, np.moveaxis(inputs, -1, 0)))
        return inputs_by_feature, scaler.apply(inputs)

    def _width(self) -> int:
        empty_columns = {
            "inputs": pa.array([], pa.list_(pa.list_(pa.float64()))),
            "statics": pa.array([], pa.list_(pa.float64())),
        }
        return self.design(pa.record_batch(empty_columns))[0].shape[1]


class HybridForecaster(WindowForecaster):
    """Forecasts from weather and location features, without using past temperatures."""

    def design(self, batch: pa.RecordBatch) -> tuple[np.ndarray, float]:
        days, scaled = self._days(batch)
        scaler = self.scalers["static"]
        statics = to_tensor(batch["statics"], len(scaler.features))
        month = np.stack([days["month_sin"], days["month_cos"]], axis=-1)
        # The mean month encoding indicates how far the window extends into its last month.
        season = np.hstack([month[:, -1], month.mean(axis=1)])
        climate = _climate_terms(statics[:, scaler.features.index("latitude")], season)
        return (
            np.hstack([climate, damp(scaler.apply(statics)), _flatten(damp(scaled))]),
            0.0,
        )


class HorizonForecaster(WindowForecaster):
    """Forecasts from the flattened window, with location and seasonal features repeated for each day."""

    def design(self, batch: pa.RecordBatch) -> tuple[np.ndarray, float]:
        days, scaled = self._days(batch)
        season = np.column_stack(
            [days["day_year_sin"][:, -1], days["day_year_cos"][:, -1]]
        )
        climate = _climate_terms(np.median(days["latitude"], axis=1), season)
        return np.hstack([climate, _flatten(damp(scaled))]), 0.0


class SequenceForecaster(WindowForecaster):
    """Forecasts the anomaly relative to the last week's median temperature, which generalises to unseen locations.

    Daily features must be ordered as location and calendar, then temperature, then other weather.
    Only the last day's location and calendar features are used, since they determine those of the other days.
    """

    def design(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        days, scaled = self._days(batch)
        anomalies, baseline = compute_temperature_anomalies(days[TEMPERATURE])
        temperature_idx = self.scalers["dynamic"].features.index(TEMPERATURE)
        context = damp(scaled[:, -1, :temperature_idx])
        weather = damp(scaled[:, :, temperature_idx + 1 :])
        weather_anomalies = weather[:, -3:] - weather.mean(axis=1, keepdims=True)
        season = np.column_stack(
            [days["day_of_year_sin"][:, -1], days["day_of_year_cos"][:, -1]]
        )
        drift = season * damp(np.median(days["latitude"], axis=1, keepdims=True) / 30)
        return (
            np.hstack(
                [
                    anomalies,
                    _flatten(weather_anomalies),
                    drift,
                    _CONTEXT_FEATURE_SCALE * context,
                ]
            ),
            baseline,
        )


def _climate_terms(latitude: np.ndarray, season: np.ndarray) -> np.ndarray:
    """Build features for poleward cooling and for seasonality that grows with latitude and flips by hemisphere.

    These features are deliberately scaled up so that the ridge penalty mainly shrinks the weather
    coefficients. A request without weather data then still gets its location's climatology.
    """
    scaled_latitude = 9 * damp(latitude[:, None] / 90)
    return 50 * np.hstack(
        [np.abs(scaled_latitude), scaled_latitude**2 / 5, scaled_latitude * season]
    )


def _flatten(days: np.ndarray) -> np.ndarray:
    return days.reshape(len(days), days.shape[1] * days.shape[2])
