"""Gap-filled daily means, and the sliding windows used to train the seven-day forecasters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.calendar import DAY_CYCLES, DAY_PARTS
from skyledger.functions.columns import drop_null_rows, double_array, numeric_columns
from skyledger.operators.ranking import build_label_index
from skyledger.operators.scaling import Scaler
from skyledger.operators.splits import TRAIN_VALIDATION_TEST
from skyledger.operators.timeseries import DAY_KEY, SlidingWindows, fill_gaps
from skyledger.plans.preparation.cleaning import prepare, save_prepared
from skyledger.plans.series.countries import GEO_FEATURES, with_country_geo_features
from skyledger.plans.series.daily import MEASURES, build_lag_features, load_daily
from skyledger.session import rebind_with_settings
from skyledger.sources.schemas import SOURCE_COLUMNS, TEMPERATURE
from skyledger.sources.scratch import materialize, materialize_bucketed
from skyledger.sources.sizing import rebind_with_small_tasks, spread, with_small_tasks
from skyledger.sources.tables import local_table
from skyledger.sources.workspace import Workspace

FORECAST_DAYS = 7

#: Countries with more readings than this are pre-aggregated by day before repartitioning by country, to limit skew.
MAX_UNAGGREGATED_READINGS = 20_000

# Consecutive windows overlap in all but one day. Zstandard compresses these long repeats to a few bytes.
_WINDOW_STORAGE_CONF = {"spark.sql.parquet.compression.codec": "zstd"}

# Hybrid forecaster inputs: weather features per input day, and static features per window.
HYBRID_WEATHER_FEATURES = [
    "humidity",
    "pressure_mb",
    "wind_kph",
    "cloud",
    "precip_mm",
    "uv_index",
    "visibility_km",
    "gust_kph",
    "wind_degree",
    "air_quality_ozone",
    "air_quality_pm2_5",
]
HYBRID_STATIC_FEATURES = ["latitude", "longitude", "abs_latitude", "hemisphere_encoded"]
HYBRID_WINDOWS = SlidingWindows(
    [*HYBRID_WEATHER_FEATURES, "month_sin", "month_cos"], TEMPERATURE, 14, FORECAST_DAYS
)

MULTIVARIATE_WINDOWS = SlidingWindows(
    ["latitude", "longitude", *GEO_FEATURES, *DAY_PARTS, *DAY_CYCLES, *MEASURES],
    TEMPERATURE,
    30,
    FORECAST_DAYS,
)


def resample_daily(prepared: DataFrame, fill_limit: int = 2) -> DataFrame:
    """Resample all numeric columns to daily means per country, filling up to ``fill_limit`` days per gap.

    A prepared column is either fully populated or entirely null, so all means share one count. Most days have
    few readings, so these skip pre-aggregation, and one shuffle by country covers both averaging and gap filling.
    """
    numeric_cols = numeric_columns(prepared.drop("row_id"))
    readings = prepared.filter(
        "country IS NOT NULL AND last_updated IS NOT NULL"
    ).selectExpr(
        "country",
        "to_date(last_updated) AS obs_date",
        *[f"double({name}) AS {name}" for name in numeric_cols],
    )
    row_counts = readings.groupBy("country").count()
    hot_keys = F.broadcast(
        materialize(
            row_counts.filter(f"count > {MAX_UNAGGREGATED_READINGS}").select("country")
        )
    )
    agg_exprs = [
        F.count("*").alias("_readings"),
        *[F.sum(name).alias(name) for name in numeric_cols],
    ]
    preaggregated = (
        readings.join(hot_keys, "country", "left_semi")
        .groupBy(*DAY_KEY)
        .agg(*agg_exprs)
    )
    unaggregated = readings.join(hot_keys, "country", "left_anti").withColumn(
        "_readings", F.lit(1)
    )
    grouped = spread(unaggregated.unionByName(preaggregated), "country").groupBy(
        *DAY_KEY
    )
    daily_means = grouped.agg(
        *[F.expr(f"sum({name}) / sum(_readings) AS {name}") for name in numeric_cols]
    )
    return fill_gaps(drop_null_rows(daily_means), fill_limit)


def assign_country_ids(resampled: DataFrame) -> DataFrame:
    """Assign a ``country_id`` to every country, including those with too few days for a window."""
    return build_label_index(resampled, "country", "country_id")


def hybrid_windows(resampled: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Build the hybrid forecaster's windows, taking ``statics`` from the first day of each."""
    return HYBRID_WINDOWS.cut(
        resampled.withColumn("statics", double_array(HYBRID_STATIC_FEATURES)),
        ["statics", *extra_cols],
    )


def load_prepared(workspace: Workspace, windows: SlidingWindows) -> DataFrame:
    """Load the prepared columns that ``windows`` requires, with Zstandard compression set for derived tables."""
    required_cols = list(
        dict.fromkeys(
            [
                "country",
                "last_updated",
                *HYBRID_STATIC_FEATURES,
                *windows.features,
                windows.target,
            ]
        )
    )
    source_cols = [name for name in required_cols if name in SOURCE_COLUMNS]
    prepared = workspace.saved("prepared_observations") or prepare(
        rebind_with_small_tasks(workspace.source("observations")), source_cols
    )
    return rebind_with_settings(
        rebind_with_small_tasks(prepared.select(*required_cols)), _WINDOW_STORAGE_CONF
    )


def load_resampled(
    workspace: Workspace, windows: SlidingWindows, prepared: DataFrame | None = None
) -> DataFrame:
    """Load the saved gap-filled series if it is up to date, otherwise resample the columns ``windows`` requires."""
    saved = workspace.saved("resampled_daily")
    return saved or materialize_bucketed(
        resample_daily(prepared or load_prepared(workspace, windows)), "country"
    )


def load_features_with_geo(workspace: Workspace) -> DataFrame:
    """Build the lag features and add each country's geographic features.

    Repartitioning while the rows are still narrow avoids shuffling all feature columns when building windows.
    """
    return with_country_geo_features(
        build_lag_features(spread(load_daily(workspace), "country"))
    )


def resample_daily_gap_fill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the gap-filled daily means shared by training, export and evaluation."""
    workspace = Workspace(with_small_tasks(spark), data_dir, output_dir)
    return workspace.save(
        "resampled_daily",
        resample_daily(
            workspace.saved("prepared_observations") or save_prepared(workspace)
        ),
    )


def hybrid_training_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save every 14-day weather window with its location features and the next 7 temperatures as targets."""
    workspace = Workspace(spark, data_dir, output_dir)
    resampled = load_resampled(workspace, HYBRID_WINDOWS)
    windows = hybrid_windows(
        resampled.join(assign_country_ids(resampled), "country"), ["country_id"]
    )
    columns = [
        "country",
        "window_start",
        "target_start",
        "country_id",
        "inputs",
        "statics",
        "targets",
    ]
    return workspace.save(
        "hybrid_windows",
        rebind_with_settings(windows.select(*columns), _WINDOW_STORAGE_CONF),
    )


def multivariate_training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sliding windows of 30 days by 25 features, with the next 7 temperatures as targets."""
    return MULTIVARIATE_WINDOWS.cut(load_features_with_geo(Workspace(spark, data_dir)))


def export_scaling_artifacts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the hybrid forecaster's two scalers and the country codes on all days, and save them as one bundle."""
    workspace = Workspace(spark, data_dir, output_dir)
    resampled = load_resampled(workspace, HYBRID_WINDOWS)
    scalers = {
        "dynamic": Scaler.fit(resampled, HYBRID_WINDOWS.features),
        "static": Scaler.fit(resampled, HYBRID_STATIC_FEATURES),
    }
    with workspace.outputs.publish("scaling_artifacts") as bundle:
        bundle.write_document(
            "scalers", {group: vars(scaler) for group, scaler in scalers.items()}
        )
        num_countries = bundle.write_table(
            assign_country_ids(resampled), "country_codes"
        ).count()
    return local_table(
        spark,
        [
            (feature, group, index, center, scale, scaler.fitted_rows, num_countries)
            for group, scaler in scalers.items()
            for feature, index, center, scale in scaler.rows()
        ],
        "feature string, feature_group string, feature_index int, center double, scale double, "
        "fitted_rows bigint, num_countries bigint",
    )


def window_split_scaler(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the 14-day windows 70/15/15 in order, fit a scaler on the train split and save the scaled windows."""
    workspace = Workspace(spark, data_dir, output_dir)
    split_df = HYBRID_WINDOWS.split_in_order(
        load_resampled(workspace, HYBRID_WINDOWS), TRAIN_VALIDATION_TEST
    )
    scaler = HYBRID_WINDOWS.fit_scaler(split_df)
    with workspace.outputs.publish("scaled_windows") as bundle:
        bundle.write_document("scaler", vars(scaler))
        bundle.write_table(hybrid_windows(scaler.transform(split_df), ["split"]))
    split_counts = split_df.selectExpr(
        *[f"count_if(split = '{name}')" for name in TRAIN_VALIDATION_TEST]
    ).first()
    return local_table(
        spark,
        [(*row, *split_counts) for row in scaler.rows()],
        "feature string, feature_index int, center double, scale double, "
        "train_windows bigint, validation_windows bigint, test_windows bigint",
    )
