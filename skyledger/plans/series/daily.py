"""Daily aggregates per country, and the feature tables built on them for the next-day models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.calendar import DAY_CYCLES, DAY_PARTS, day_features
from skyledger.functions.columns import existing_columns, drop_null_rows, double_array
from skyledger.operators.ranking import build_label_index
from skyledger.operators.scaling import Scaler
from skyledger.operators.splits import date_split
from skyledger.operators.timeseries import DAY_KEY, country_date_window
from skyledger.plans.preparation.cleaning import aggregate_by_country
from skyledger.sources.schemas import TEMPERATURE, to_ddl
from skyledger.sources.scratch import materialize
from skyledger.sources.workspace import Workspace

MEASURES = [
    TEMPERATURE,
    "humidity",
    "pressure_mb",
    "wind_kph",
    "precip_mm",
    "cloud",
    "uv_index",
]
AVERAGED_MEASURES = [name for name in MEASURES if name != "precip_mm"]
DAILY_INPUTS = ["country", "last_updated", "latitude", "longitude", *MEASURES]
DAILY_COLUMNS = [*DAY_KEY, "readings", *MEASURES, "latitude", "longitude"]
DAILY_SCHEMA = f"country string, obs_date date, readings bigint, {to_ddl(dict.fromkeys(DAILY_COLUMNS[3:], 'double'))}"
_FLAG_COLUMNS = ["is_anomaly"]

MIN_DAYS_FOR_ENCODING = 30
LAGS = (1, 2, 3, 7, 14, 30)
HISTORY_FEATURES = [
    *(f"temp_lag_{k}" for k in LAGS),
    "temp_rolling_mean_7",
    "temp_rolling_mean_14",
    "temp_rolling_std_7",
]
GLOBAL_LAG_FEATURES = [
    "country_encoded",
    "latitude",
    "longitude",
    *DAY_PARTS,
    *DAY_CYCLES,
    *HISTORY_FEATURES,
]


def build_daily_aggregates(
    readings: DataFrame,
    country_fixes: DataFrame | None = None,
    order: str = "row_id",
    day: str = "to_date(last_updated)",
) -> DataFrame:
    """Build the daily series, including a non-null count per mean to support incremental merges."""
    coord_cols = ["latitude", "longitude"]
    flag_cols = existing_columns(readings, _FLAG_COLUMNS)
    unaggregated = drop_null_rows(readings, ["country", "last_updated"]).selectExpr(
        f"{order} AS row_id",
        "country",
        f"{day} AS obs_date",
        "1L AS readings",
        *MEASURES,
        *coord_cols,
        *[f"bigint({name} IS NOT NULL) AS {name}_count" for name in AVERAGED_MEASURES],
        *[f"IF({name} IS NULL, NULL, {order}) AS {name}_order" for name in coord_cols],
        *flag_cols,
    )
    agg_exprs = {
        **{name: f"min_by({name}, {name}_order)" for name in coord_cols},
        **{f"{name}_order": f"min({name}_order)" for name in coord_cols},
        **{flag: f"max({flag})" for flag in flag_cols},
    }
    return aggregate_by_country(
        unaggregated, country_fixes, ["obs_date"], **agg_exprs
    ).selectExpr(
        *DAY_KEY,
        "readings",
        *[f"try_divide({name}, {name}_count) AS {name}" for name in AVERAGED_MEASURES],
        "coalesce(precip_mm, 0) AS precip_mm",
        *coord_cols,
        *[f"{name}_count" for name in AVERAGED_MEASURES],
        *flag_cols,
    )


def daily_series(
    readings: DataFrame, country_fixes: DataFrame | None = None
) -> DataFrame:
    """Return mean weather, total precipitation and the first non-null coordinates per country and date.

    Country names are corrected with ``country_fixes``. If the readings have ``is_anomaly``, a day is
    anomalous when any of its readings is.
    """
    return build_daily_aggregates(readings, country_fixes).select(
        *DAILY_COLUMNS, *existing_columns(readings, _FLAG_COLUMNS)
    )


def merge_daily_aggregates(
    existing: DataFrame, updates: DataFrame, *extra_exprs: str
) -> DataFrame:
    """Combine ``updates`` with the matching ``existing`` aggregates and return the rows to upsert.

    Adds ``new_readings``, ``merge_action`` and any ``extra_exprs``, which are SQL expressions over
    the join aliases ``old`` and ``new``.
    """

    def sum_sql(name: str) -> str:
        return f"(coalesce(old.{name}, 0) + new.{name})"

    def weighted_mean_sql(name: str) -> str:
        weighted_sum = " + ".join(
            f"coalesce({side}.{name} * {side}.{name}_count, 0)"
            for side in ("old", "new")
        )
        return f"try_divide({weighted_sum}, {sum_sql(f'{name}_count')})"

    sum_cols = [
        "readings",
        "precip_mm",
        *(f"{name}_count" for name in AVERAGED_MEASURES),
    ]
    return (
        updates.alias("new")
        .join(existing.alias("old"), DAY_KEY, "left")
        .selectExpr(
            *DAY_KEY,
            *[f"{sum_sql(name)} AS {name}" for name in sum_cols],
            *[f"{weighted_mean_sql(name)} AS {name}" for name in AVERAGED_MEASURES],
            *[
                f"coalesce(old.{name}, new.{name}) AS {name}"
                for name in ("latitude", "longitude")
            ],
            "new.readings AS new_readings",
            "IF(old.readings IS NULL, 'inserted', 'updated') AS merge_action",
            *extra_exprs,
        )
    )


def history_features() -> dict[str, Column]:
    """Return row-based temperature lags and rolling statistics that exclude the current row."""
    window = country_date_window()
    window_7 = window.rowsBetween(-7, -1)
    window_14 = window.rowsBetween(-14, -1)
    return {
        **{f"temp_lag_{k}": F.lag(TEMPERATURE, k).over(window) for k in LAGS},
        "temp_rolling_mean_7": F.avg(TEMPERATURE).over(window_7),
        "temp_rolling_mean_14": F.avg(TEMPERATURE).over(window_14),
        "temp_rolling_std_7": F.stddev_samp(TEMPERATURE).over(window_7),
    }


def build_lag_features(daily: DataFrame) -> DataFrame:
    """Add calendar and history features, dropping days with null measures or an incomplete history."""
    history_cols = history_features()
    complete_days = drop_null_rows(daily.drop("readings").withColumns(history_cols))
    calendar_cols = [
        feature.alias(name) for name, feature in day_features("obs_date").items()
    ]
    return complete_days.select(
        *daily.drop("readings").columns, *calendar_cols, *history_cols
    )


def country_codes(daily: DataFrame) -> DataFrame:
    """Label-encode countries with at least ``MIN_DAYS_FOR_ENCODING`` days as ``country_encoded``."""
    eligible = (
        daily.groupBy("country").count().filter(f"count >= {MIN_DAYS_FOR_ENCODING}")
    )
    return build_label_index(eligible, "country", "country_encoded")


def load_daily(workspace: Workspace) -> DataFrame:
    """Load the saved daily series if it is up to date, otherwise compute it from the readings."""
    return workspace.saved("daily_series") or daily_series(
        workspace.source("observations"), workspace.source("country_fixes")
    )


def load_complete_days(workspace: Workspace) -> DataFrame:
    """Load only the key, month, coordinate and measure columns of the training table."""
    features = workspace.saved("daily_lag_features") or build_lag_features(
        load_daily(workspace)
    )
    return features.select(*DAY_KEY, "month", "latitude", "longitude", *MEASURES)


def load_encoded_features(workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    """Return the lag features joined to their country codes, and the country code lookup table."""
    features = workspace.saved("daily_lag_features")
    codes = workspace.saved("country_codes")
    if features and codes:
        return features, codes
    daily = materialize(load_daily(workspace))
    codes = workspace.save("country_codes", country_codes(daily))
    return build_lag_features(daily).join(codes, "country"), codes


def daily_country_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the base table for the forecasting jobs, with one row per country and day."""
    workspace = Workspace(spark, data_dir, output_dir)
    return workspace.save(
        "daily_series",
        daily_series(
            workspace.source("observations"), workspace.source("country_fixes")
        ),
    )


def daily_lag_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the training table for the next-day models, and the country codes it uses."""
    workspace = Workspace(spark, data_dir, output_dir)
    features, _ = load_encoded_features(workspace)
    return workspace.save("daily_lag_features", features)


def temporal_split_scaling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the training table by date and standardise it with a scaler fitted on the train split only."""
    workspace = Workspace(spark, data_dir, output_dir)
    split_df = date_split(materialize(load_encoded_features(workspace)[0]), "obs_date")
    scaler = Scaler.fit(split_df.filter("split = 'train'"), GLOBAL_LAG_FEATURES)
    workspace.outputs.write_document("lag_feature_scaler", vars(scaler))
    features = F.when(F.lit(scaler.fitted_rows > 0), double_array(scaler.expressions()))
    return split_df.select(
        *DAY_KEY,
        "split",
        features.alias("features"),
        F.col(TEMPERATURE).alias("target"),
    )
