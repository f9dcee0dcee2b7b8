"""Temperature by climate zone, season and country."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import drop_null_rows, percent
from skyledger.functions.geo import READING_ZONES, hemisphere, place_labels
from skyledger.operators.ranking import with_row_number, top_ranked
from skyledger.plans.preparation.cleaning import (
    normalise_summary_countries,
    aggregate_by_country,
)
from skyledger.plans.series.countries import temperature_statistics
from skyledger.sources.schemas import TEMPERATURE
from skyledger.sources.tables import local_table, read_table
from skyledger.sources.workspace import Workspace

MIN_RECORDS_FOR_EXTREMES = 100


def _round_for_ranking(column: str) -> Column:
    """Round to 9 decimals so that floating-point noise from summation order cannot affect ranks."""
    return F.round(column, 9)


def zone_report(readings: DataFrame) -> DataFrame:
    """Return the share of readings, temperature statistics and rank (hottest first) for all five zones."""
    zone_stats = (
        readings.filter("latitude IS NOT NULL")
        .groupBy(READING_ZONES.code("latitude").alias("zone_code"))
        .agg(F.count("*").alias("records"), *temperature_statistics())
    )
    zones = local_table(
        readings.sparkSession,
        enumerate(READING_ZONES.names),
        "zone_code int, climate_zone string",
    )
    all_zone_stats = zones.join(zone_stats, "zone_code", "left").fillna({"records": 0})
    return top_ranked(
        all_zone_stats,
        [F.desc("temp_mean"), "zone_code"],
        len(READING_ZONES.names),
        "place",
    ).select(
        "climate_zone",
        "zone_code",
        "records",
        percent("records", F.expr("sum(records) OVER ()")).alias("share_pct"),
        "temp_mean",
        "temp_std",
        "temp_min",
        "temp_max",
        F.expr("IF(temp_mean IS NULL, NULL, place) AS warmth_rank"),
    )


def monthly_patterns(
    readings: DataFrame, country_fixes: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compute the mean temperature per calendar month for each climate zone, hemisphere and continent."""
    labels = place_labels("latitude", READING_ZONES)
    dimensions = [*labels, "continent"]
    partial_aggs = (
        drop_null_rows(readings, ["last_updated", TEMPERATURE])
        .withColumns(labels)
        .groupBy("country", *labels, F.month("last_updated").alias("month"))
        .agg(F.count("*").alias("n"), F.sum(TEMPERATURE).alias("total"))
    )
    enriched = normalise_summary_countries(partial_aggs, country_fixes).join(
        countries, "country", "left"
    )
    return (
        enriched.unpivot(
            ["month", "n", "total"], dimensions, "group_kind", "group_name"
        )
        .filter("group_name IS NOT NULL")
        .groupBy("group_kind", "group_name", "month")
        .agg(F.sum("n").alias("records"), F.expr("sum(total) / sum(n) AS temp_mean"))
    )


def country_monthly_means(readings: DataFrame, country_fixes: DataFrame) -> DataFrame:
    """Compute ``records`` and ``mean`` temperature per normalised country and calendar month (nullable)."""
    agg_inputs = readings.filter("country IS NOT NULL").selectExpr(
        "country",
        "month(last_updated) AS month",
        "1L AS records",
        f"bigint({TEMPERATURE} IS NOT NULL) AS n",
        f"{TEMPERATURE} AS total",
    )
    return aggregate_by_country(agg_inputs, country_fixes, ["month"]).withColumn(
        "mean", F.try_divide("total", "n")
    )


def month_heatmap(monthly_means: DataFrame, top: int) -> DataFrame:
    """Pivot ``country_monthly_means`` output to one column per month for the ``top`` countries by record count."""
    month_columns = [
        F.expr(f"max(IF(month = {m}, mean, NULL)) AS month_{m}") for m in range(1, 13)
    ]
    pivoted = monthly_means.groupBy("country").agg(
        F.sum("records").alias("records"), *month_columns
    )
    ranked = top_ranked(pivoted, [F.desc("records"), "country"], top, "volume_rank")
    return ranked.select("country", "volume_rank", *pivoted.columns[1:])


def seasonal_amplitudes(monthly_means: DataFrame) -> DataFrame:
    """Rank countries by the range (max - min) of their ``country_monthly_means``, largest first."""
    amplitudes = (
        drop_null_rows(monthly_means, ["month", "mean"])
        .groupBy("country")
        .agg(
            F.expr("int(count(*)) AS month_count"),
            F.max("mean").alias("warmest_mean"),
            F.min("mean").alias("coldest_mean"),
            F.expr("max(mean) - min(mean) AS amplitude"),
        )
    )
    return with_row_number(
        amplitudes,
        [_round_for_ranking("amplitude").desc(), "country"],
        "amplitude_rank",
    )


def extreme_countries(
    readings: DataFrame, country_fixes: DataFrame, top: int
) -> DataFrame:
    """Return the ``top`` hottest and coldest countries by mean temperature, among those with enough records."""
    partial_aggs = (
        drop_null_rows(readings, ["country"])
        .groupBy("country")
        .agg(
            *[
                F.expr(f"{function}({TEMPERATURE}) AS {function}_t")
                for function in ("count", "sum", "avg", "var_pop")
            ],
            *[
                F.expr(f"{function}(humidity) AS {function}_h")
                for function in ("count", "sum")
            ],
        )
    )
    pooled_mean = "try_divide(sum(sum_t) OVER (PARTITION BY country), sum(count_t) OVER (PARTITION BY country))"
    country_stats = (
        normalise_summary_countries(partial_aggs, country_fixes)
        .withColumn("mean", F.expr(pooled_mean))
        .groupBy("country")
        .agg(
            F.sum("count_t").alias("records"),
            F.max("mean").alias("temp_mean"),
            F.expr(
                "sqrt(try_divide(sum(count_t * (var_pop_t + pow(avg_t - mean, 2))), sum(count_t) - 1)) AS temp_std"
            ),
            F.expr("try_divide(sum(sum_h), sum(count_h)) AS humidity_mean"),
        )
        .filter(f"records >= {MIN_RECORDS_FOR_EXTREMES}")
    )
    sort_key = _round_for_ranking("temp_mean")
    hottest = top_ranked(
        country_stats, [sort_key.desc(), F.asc("country")], top, "side_rank"
    )
    coldest = top_ranked(
        country_stats, [sort_key.asc(), F.desc("country")], top, "side_rank"
    )
    extremes = hottest.withColumn("side", F.lit("hottest")).unionByName(
        coldest.withColumn("side", F.lit("coldest"))
    )
    return extremes.select("side", "side_rank", *country_stats.columns)


def hemisphere_summary(readings: DataFrame) -> DataFrame:
    """Compute temperature and humidity statistics per hemisphere."""
    return (
        readings.filter("latitude IS NOT NULL")
        .groupBy(hemisphere("latitude").alias("hemisphere"))
        .agg(
            F.count("*").alias("records"),
            *temperature_statistics(),
            F.avg("humidity").alias("humidity_mean"),
            F.stddev_samp("humidity").alias("humidity_std"),
        )
    )


def climate_zone_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of readings and temperature statistics for each climate zone."""
    return zone_report(read_table(spark, data_dir, "observations"))


def monthly_climate_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly mean temperatures for each climate zone, hemisphere and continent."""
    workspace = Workspace(spark, data_dir)
    return monthly_patterns(
        *map(workspace.source, ("observations", "country_fixes", "countries"))
    )


def top_countries_month_heatmap(
    spark: SparkSession, data_dir: str, *, top: int = 20
) -> DataFrame:
    """Tabulate mean temperature by month for the countries with the most readings."""
    workspace = Workspace(spark, data_dir)
    return month_heatmap(
        country_monthly_means(
            workspace.source("observations"), workspace.source("country_fixes")
        ),
        top,
    )


def seasonal_amplitude_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all countries by seasonal temperature amplitude, largest first."""
    workspace = Workspace(spark, data_dir)
    return seasonal_amplitudes(
        country_monthly_means(
            workspace.source("observations"), workspace.source("country_fixes")
        )
    )


def hottest_coldest_countries(
    spark: SparkSession, data_dir: str, *, top: int = 15
) -> DataFrame:
    """List the hottest and the coldest countries."""
    workspace = Workspace(spark, data_dir)
    return extreme_countries(
        workspace.source("observations"), workspace.source("country_fixes"), top
    )


def hemisphere_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the temperature and humidity of the two hemispheres."""
    return hemisphere_summary(read_table(spark, data_dir, "observations"))
