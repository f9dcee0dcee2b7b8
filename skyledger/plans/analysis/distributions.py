"""Distributions of the measures, and outlier detection by z-score and interquartile range (IQR)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import drop_null_rows, percent
from skyledger.functions.geo import READING_ZONES, place_labels
from skyledger.operators.binning import equal_width_bins
from skyledger.operators.joins import lookup_join
from skyledger.operators.quantiles import (
    column_distributions,
    iqr_fences,
    outside_fences,
    quartiles,
    value_distribution,
)
from skyledger.plans.preparation.cleaning import fixed_readings
from skyledger.plans.quality.profiles import create_column_names_df
from skyledger.plans.series.daily import MEASURES
from skyledger.sources.schemas import TEMPERATURE
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import read_table
from skyledger.sources.workspace import Workspace

Z_SCORE_THRESHOLD = 3
_QUARTILE_ACCURACY = 1_000


def outlier_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count outliers per column by z-score (beyond three standard deviations) and by exact IQR fences."""
    distribution = column_distributions(df, columns)
    stddev = F.expr(
        "sqrt(sum(records * pow(value - mean, 2)) / sum(records)) AS deviation"
    )
    column_stats = (
        distribution.groupBy("column_name")
        .agg(stddev, *quartiles())
        .withColumns(iqr_fences())
    )
    counts = (
        distribution.join(F.broadcast(column_stats), "column_name")
        .groupBy("column_name", "lower_bound", "upper_bound")
        .agg(
            F.sum("records").alias("value_count"),
            F.expr(
                f"sum(IF(abs(value - mean) > {Z_SCORE_THRESHOLD} * deviation, records, 0)) AS zscore_outliers"
            ),
            F.sum(F.when(outside_fences(), F.col("records"))).alias("iqr_outliers"),
        )
    )
    return (
        create_column_names_df(df.sparkSession, columns)
        .join(counts, "column_name", "left")
        .fillna(0, ["value_count", "zscore_outliers", "iqr_outliers"])
        .select(
            "column_name",
            "value_count",
            "zscore_outliers",
            percent("zscore_outliers", "value_count").alias("zscore_pct"),
            "lower_bound",
            "upper_bound",
            "iqr_outliers",
            percent("iqr_outliers", "value_count").alias("iqr_pct"),
        )
    )


def boxplot_stats_by_region(readings: DataFrame, measure: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts of a measure per climate zone and per hemisphere."""
    group_keys = ["group_kind", "group_name"]
    labels = place_labels("latitude", READING_ZONES)
    unpivoted = (
        readings.filter("latitude IS NOT NULL")
        .withColumns(labels)
        .unpivot([measure], list(labels), *group_keys)
    )
    distribution = value_distribution(unpivoted, measure, group_keys)
    region_stats = (
        distribution.groupBy(*group_keys).agg(*quartiles()).withColumns(iqr_fences())
    )
    inlier_value = F.when(~outside_fences(), F.col("value"))
    return (
        distribution.join(F.broadcast(region_stats), group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sum("records").alias("records"),
            *[F.max(name).alias(name) for name in ("p25", "p50", "p75")],
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            F.sum(F.when(outside_fences(), F.col("records")).otherwise(0)).alias(
                "outliers"
            ),
        )
    )


def country_outliers(readings: DataFrame) -> DataFrame:
    """Compute approximate IQR fences per country and the exact number of temperatures outside them."""
    temperatures = drop_null_rows(readings.select("row_id", "country", TEMPERATURE))
    quartiles_expr = F.expr(
        f"approx_percentile({TEMPERATURE}, array(0.25, 0.75), {_QUARTILE_ACCURACY}) AS cuts"
    )
    approx_quartiles = (
        temperatures.groupBy("country")
        .agg(F.count("*").alias("records"), quartiles_expr)
        .selectExpr("country", "records", "cuts[0] AS p25", "cuts[1] AS p75")
    )
    # Approximate percentiles depend on merge order, so materialize the fences before counting outliers.
    fences = materialize(approx_quartiles.withColumns(iqr_fences()))
    outliers = lookup_join(temperatures, fences, ["country"], "row_id", "inner").filter(
        outside_fences(TEMPERATURE)
    )
    counts = outliers.groupBy("country").agg(F.count("*").alias("outliers"))
    return fences.join(counts, "country", "left").fillna({"outliers": 0})


def outlier_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count z-score and IQR outliers for the seven main measures and save the counts as JSON."""
    workspace = Workspace(spark, data_dir, output_dir)
    summary = materialize(outlier_counts(workspace.source("observations"), MEASURES))
    workspace.outputs.write_json_lines("outlier_summary", summary)
    return summary


def box_summaries(
    spark: SparkSession, data_dir: str, *, measure: str = TEMPERATURE
) -> DataFrame:
    """Compute box plot statistics for a measure by climate zone and hemisphere."""
    return boxplot_stats_by_region(read_table(spark, data_dir, "observations"), measure)


def approx_country_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count temperature outliers per country using approximate IQR fences, which scale to large groups."""
    return country_outliers(fixed_readings(Workspace(spark, data_dir)))


def temperature_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = 50
) -> DataFrame:
    """Count the readings in equal-width temperature bins over the observed range."""
    return equal_width_bins(
        read_table(spark, data_dir, "observations"), TEMPERATURE, bins
    )
