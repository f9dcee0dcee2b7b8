"""Operators for daily time series.

A series has one row per ``country`` and ``obs_date``. Its length is bounded by the date range,
regardless of how many readings a country has, so windows partitioned by country are safe here.
They would not be safe on raw readings.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.columns import double_array, require_columns
from skyledger.operators.batches import to_lists, to_tensor
from skyledger.operators.ranking import with_offsets
from skyledger.operators.scaling import Scaler
from skyledger.operators.splits import SEED, positional_split, random_split
from skyledger.sources.scratch import materialize, materialize_bucketed
from skyledger.sources.sizing import spread

DAY_KEY = ["country", "obs_date"]

_WINDOWS_PER_BATCH = 1_024


def country_date_window() -> WindowSpec:
    """Return a window partitioned by country and ordered by date."""
    return Window.partitionBy("country").orderBy("obs_date")


def with_row_position(daily: DataFrame) -> DataFrame:
    """Add the zero-based ``row_position`` within each series and the ``series_length``."""
    unbounded = country_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return daily.withColumns(
        {
            "row_position": F.row_number().over(country_date_window()) - 1,
            "series_length": F.count("*").over(unbounded),
        }
    )


def fill_gaps(daily: DataFrame, limit: int) -> DataFrame:
    """Fill the first ``limit`` missing days of each gap by linear interpolation and flag them ``is_filled``.

    Each row is exploded into the missing days that follow it, which avoids building and joining a date spine.
    """
    measures = [name for name in daily.columns if name not in DAY_KEY]
    interpolation_sql = "zip_with(_values, _next._values, (here, there) -> here + (there - here) * _step / _gap)"
    return (
        daily.select(*DAY_KEY, double_array(measures).alias("_values"))
        .withColumn(
            "_next", F.lead(F.struct("obs_date", "_values")).over(country_date_window())
        )
        .withColumn("_gap", F.expr("coalesce(datediff(_next.obs_date, obs_date), 1)"))
        .withColumn("_step", F.expr(f"explode(sequence(0, least(_gap - 1, {limit})))"))
        .withColumn("_day", F.expr(f"IF(_step = 0, _values, {interpolation_sql})"))
        .selectExpr(
            "country",
            "date_add(obs_date, _step) AS obs_date",
            "_step > 0 AS is_filled",
            *[f"get(_day, {index}) AS {name}" for index, name in enumerate(measures)],
        )
    )


@dataclass(frozen=True)
class SlidingWindows:
    """Sliding windows over consecutive rows of a series: ``input_days`` of features, then ``target_days``.

    The windowed data is many times larger than the series. Splitting and scaling therefore run on the
    series, where each row represents the window that starts on it. The windows are built last and
    never shuffled.
    """

    features: Sequence[str]
    target: str
    input_days: int
    target_days: int

    @property
    def length(self) -> int:
        return self.input_days + self.target_days

    def cut(
        self, daily: DataFrame, extra_cols: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Build one row per window, taking ``extra_cols`` from the window's first day."""
        inputs = F.collect_list("step").over(
            country_date_window().rowsBetween(0, self.input_days - 1)
        )
        windows = self._days(daily, [*extra_cols, inputs.alias("inputs")]).drop("step")
        return windows.withColumnRenamed("obs_date", "window_start").filter(
            F.size("targets") == self.target_days
        )

    def steps(
        self, daily: DataFrame, extra_cols: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Return each day, in order, as a window start holding only that day's feature vector (``step``).

        ``assemble`` builds the full windows inside a task, so each day is sent to the model only once.
        """
        # Sort before renaming the date column so Spark can tell that the rows are already in this order.
        return (
            self._days(daily, extra_cols)
            .sortWithinPartitions(*DAY_KEY)
            .withColumnRenamed("obs_date", "window_start")
        )

    def _days(self, daily: DataFrame, extra_cols: Sequence[Column | str]) -> DataFrame:
        require_columns(daily, [*self.features, self.target])
        window = country_date_window()
        steps_df = spread(daily, "country").withColumn(
            "step", double_array(self.features)
        )
        return steps_df.select(
            *DAY_KEY,
            F.lead("obs_date", self.input_days).over(window).alias("target_start"),
            *extra_cols,
            "step",
            F.collect_list(self.target)
            .over(window.rowsBetween(self.input_days, self.length - 1))
            .alias("targets"),
        )

    def assemble(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Given all ``steps`` rows of a partition, yield those that start a complete window, adding ``inputs``."""
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            for offset in range(0, len(batch), _WINDOWS_PER_BATCH):
                days = pa.concat_batches(
                    [*buffer, batch.slice(offset, _WINDOWS_PER_BATCH)]
                )
                ready_count = max(len(days) - self.input_days + 1, 0)
                starts = np.flatnonzero(
                    days["targets"].value_lengths().to_numpy()[:ready_count]
                    == self.target_days
                )
                inputs = to_tensor(days["step"], len(self.features))[
                    starts[:, None] + np.arange(self.input_days)
                ]
                yield days.take(starts).append_column("inputs", to_lists(inputs))
                buffer = [days.slice(ready_count)]

    def split_randomly(
        self, daily: DataFrame, percents: Mapping[str, int], seed: int = SEED
    ) -> DataFrame:
        """Add a random ``split`` per window; null on a series' trailing rows, which start no complete window."""
        starts_window = (
            F.lead("obs_date", self.length - 1).over(country_date_window()).isNotNull()
        )
        return daily.withColumn(
            "split", F.when(starts_window, random_split(DAY_KEY, percents, seed))
        )

    def split_in_order(
        self, daily: DataFrame, percents: Mapping[str, int]
    ) -> DataFrame:
        """Add ``split`` in order of country, then date, so later splits contain mostly unseen countries.

        The daily rows are materialized once with their positions, so the result is cheap to reuse.
        """
        days = materialize_bucketed(
            with_row_position(spread(daily, "country")), "country"
        )
        counts = days.filter("row_position = 0").selectExpr(
            "country", f"series_length - {self.length - 1} AS windows"
        )
        offsets = materialize(
            with_offsets(counts.filter("windows > 0"), ["country"], weight="windows")
        )
        split = F.when(
            F.expr("row_position < windows"),
            positional_split("preceding + row_position", "total", percents),
        )
        return days.join(offsets, "country").select(
            *daily.columns, split.alias("split")
        )

    def split_each_series(
        self, daily: DataFrame, percents: Mapping[str, int]
    ) -> DataFrame:
        """Add ``split`` chronologically within each country, so later splits contain later dates."""
        num_windows = f"(series_length - {self.length - 1})"
        split = F.when(
            F.expr(f"row_position < {num_windows}"),
            positional_split("row_position", num_windows, percents),
        )
        return with_row_position(daily).select(*daily.columns, split.alias("split"))

    def fit_scaler(self, split_daily: DataFrame) -> Scaler:
        """Fit a scaler on the training inputs, weighting each day by the number of windows that use it as input."""
        weight = F.count_if(F.col("split") == "train").over(
            country_date_window().rowsBetween(1 - self.input_days, 0)
        )
        return Scaler.fit(
            split_daily.withColumn("_holders", weight),
            self.features,
            repeats="_holders",
        )
