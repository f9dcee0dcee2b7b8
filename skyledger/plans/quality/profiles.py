"""Profile the raw table: size, missing values, distributions and the effect of cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import (
    drop_null_rows,
    count_nulls_per_row,
    percent,
    sql_double,
)
from skyledger.functions.text import strip, title_case
from skyledger.operators.binning import equal_width_bins
from skyledger.operators.quantiles import (
    column_distributions,
    column_medians,
    quantile,
    quartiles,
    value_distribution,
)
from skyledger.operators.ranking import with_row_number, top_ranked
from skyledger.session import run_concurrently
from skyledger.sources.schemas import NUMERIC_COLUMNS, SOURCE_COLUMNS
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import local_table, read_table

MIN_SUFFICIENT_DAYS = 20

# These sketch sizes give a distinct count error of about 0.8% and a quantile rank error of about 0.001.
_DISTINCT_SKETCH_BITS = 14
_QUANTILE_SKETCH_SIZE = 3_000
_SKETCH_MERGE_BUCKETS = 1_024


def create_column_names_df(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Create one row per ``column_name``, so that all-null columns still appear in reports."""
    return local_table(spark, [(name,) for name in columns], "column_name string")


def overview(readings: DataFrame) -> DataFrame:
    """Return a one-row summary of size, duplicates, missing cells, date range and record counts per country."""
    row_counts = readings.groupBy(*SOURCE_COLUMNS).count()
    totals = row_counts.groupBy("country").agg(
        F.sum("count").alias("n"),
        F.sum(F.col("count") - 1).alias("repeats"),
        F.sum(F.col("count") * count_nulls_per_row(SOURCE_COLUMNS)).alias("nulls"),
        F.min("last_updated").alias("earliest"),
        F.max("last_updated").alias("latest"),
    )
    locations = drop_null_rows(readings.select("location_name")).distinct()
    per_country, location_count = run_concurrently(
        readings.sparkSession, lambda: materialize(totals), locations.count
    )
    median = column_medians(per_country.filter("country IS NOT NULL"), ["n"])["n"]
    return per_country.selectExpr(
        "*", "IF(country IS NULL, NULL, n) AS records"
    ).selectExpr(
        "coalesce(sum(n), 0) AS total_rows",
        "coalesce(sum(repeats), 0) AS repeated_rows",
        "coalesce(sum(nulls), 0) AS missing_cells",
        f"100D * sum(nulls) / ({len(SOURCE_COLUMNS)} * sum(n)) AS missing_pct",
        "count(country) AS country_count",
        f"{location_count}L AS location_count",
        "to_date(min(earliest)) AS first_date",
        "to_date(max(latest)) AS last_date",
        "min(records) AS min_records",
        "max(records) AS max_records",
        "avg(records) AS mean_records",
        f"{sql_double(median)} AS median_records",
        "min(struct(records, country)) FILTER (WHERE country IS NOT NULL).country AS smallest_country",
        "min(struct(-records, country)) FILTER (WHERE country IS NOT NULL).country AS largest_country",
    )


def missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null count and percentage of each column, ranked by descending null count."""
    map_entries = ", ".join(f"'{name}', count(*) - count({name})" for name in columns)
    counts = df.selectExpr("count(*) AS n", f"map({map_entries}) AS nulls")
    per_column = counts.selectExpr(
        "explode(nulls) AS (column_name, missing_count)", "n"
    )
    null_stats = per_column.withColumn(
        "missing_pct", percent("missing_count", "n")
    ).drop("n")
    return top_ranked(
        null_stats,
        [F.desc("missing_count"), "column_name"],
        len(columns),
        "missing_rank",
    )


def data_sufficiency(readings: DataFrame) -> DataFrame:
    """Return the record count, distinct day count, sufficiency flag and null percentage per raw country name."""
    daily_counts = (
        readings.filter("country IS NOT NULL")
        .groupBy("country", F.to_date("last_updated").alias("day"))
        .agg(
            F.count("*").alias("n"),
            F.sum(count_nulls_per_row(SOURCE_COLUMNS)).alias("nulls"),
        )
    )
    return daily_counts.groupBy("country").agg(
        F.sum("n").alias("records"),
        F.count("day").alias("total_days"),
        (F.count("day") >= MIN_SUFFICIENT_DAYS).alias("is_sufficient"),
        percent(F.sum("nulls"), F.sum("n") * len(SOURCE_COLUMNS)).alias("missing_pct"),
    )


def sufficiency_summary(sufficiency: DataFrame) -> DataFrame:
    """Summarize ``data_sufficiency`` in one row: day count statistics and the number of countries with too few days."""
    return value_distribution(sufficiency, "total_days", []).agg(
        F.expr("coalesce(sum(records), 0) AS country_count"),
        F.expr(
            f"coalesce(sum(records) FILTER (WHERE value < {MIN_SUFFICIENT_DAYS}), 0) AS insufficient_count"
        ),
        F.expr("bigint(min(value)) AS min_days"),
        F.expr("bigint(max(value)) AS max_days"),
        F.max("mean").alias("mean_days"),
        quantile(0.5).alias("median_days"),
    )


def type_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the column count, number of columns with nulls, and null count and percentage per data type."""
    types = local_table(
        df.sparkSession,
        df.select(*columns).dtypes,
        "column_name string, data_type string",
    )
    return (
        missing_values(df, columns)
        .join(types, "column_name")
        .groupBy("data_type")
        .agg(
            F.count("*").alias("column_count"),
            F.expr("count_if(missing_count > 0) AS incomplete_columns"),
            F.sum("missing_count").alias("missing_cells"),
            F.avg("missing_pct").alias("missing_pct"),
        )
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact quartiles in one scan."""
    summary = (
        column_distributions(df, columns)
        .groupBy("column_name")
        .agg(
            F.sum("records").alias("value_count"),
            F.max("mean").alias("mean_value"),
            F.expr(
                "sqrt(try_divide(sum(records * pow(value - mean, 2)), sum(records) - 1)) AS std_value"
            ),
            F.min("value").alias("min_value"),
            *quartiles(),
            F.max("value").alias("max_value"),
        )
    )
    return (
        create_column_names_df(df.sparkSession, columns)
        .join(summary, "column_name", "left")
        .fillna({"value_count": 0})
    )


def sketch_profile(
    df: DataFrame, columns: Sequence[str], numeric_columns: Sequence[str]
) -> DataFrame:
    """Compute each column's exact count, approximate distinct count (HLL) and approximate quartiles (KLL).

    Only sketches are shuffled. They are merged in two stages so no single task receives every partition's sketches.
    """

    def build_sketch_expr(name: str) -> str:
        hll_expr = f"hll_sketch_agg(IF({name} IS NULL, NULL, xxhash64({name})), {_DISTINCT_SKETCH_BITS})"
        kll_expr = (
            f"kll_sketch_agg_double(double({name}), {_QUANTILE_SKETCH_SIZE})"
            if name in numeric_columns
            else "NULL"
        )
        return f"struct('{name}', count({name}), {hll_expr}, binary({kll_expr}))"

    buckets = df.withColumn(
        "_lane", F.spark_partition_id() % _SKETCH_MERGE_BUCKETS
    ).groupBy("_lane")
    merged = (
        buckets.agg(
            F.expr(f"array({', '.join(map(build_sketch_expr, columns))}) AS sketches")
        )
        .selectExpr("inline(sketches) AS (column_name, n, hashes, ranks)")
        .filter("n > 0")
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("value_count"),
            F.hll_sketch_estimate(F.hll_union_agg("hashes")).alias("distinct_count"),
            F.expr("IF(count(ranks) > 0, kll_merge_agg_double(ranks), NULL) AS ranks"),
        )
    )
    profile = (
        create_column_names_df(df.sparkSession, columns)
        .join(merged, "column_name", "left")
        .fillna(0)
    )
    quartile_exprs = [
        f"kll_sketch_get_quantile_double(ranks, {pct / 100}D) AS p{pct}"
        for pct in (25, 50, 75)
    ]
    return profile.selectExpr(
        "column_name", "value_count", "distinct_count", *quartile_exprs
    )


def compare_cleaning_counts(readings: DataFrame, fixes: DataFrame) -> DataFrame:
    """Return the row count and rank of each country and condition before and after cleaning.

    Cleaning is a per-value mapping, so it is applied after aggregation instead of to every reading.
    """
    keys = ["column_name", "text_value"]
    raw_counts = (
        drop_null_rows(readings.unpivot([], ["country", "condition_text"], *keys))
        .groupBy(*keys)
        .count()
    )
    replacements = fixes.selectExpr(
        "'country' AS column_name", "raw_name AS text_value", "country AS fixed"
    )
    cleaned = F.when(
        F.col("column_name") == "country", F.coalesce("fixed", "text_value")
    )
    counts_by_side = (
        raw_counts.join(replacements, keys, "left")
        .withColumns(
            {
                "before": F.col("text_value"),
                "after": cleaned.otherwise(title_case(strip("text_value"))),
            }
        )
        .unpivot(["column_name", "count"], ["before", "after"], "side", "text_value")
        .groupBy("side", *keys)
        .agg(F.sum("count").alias("records"))
    )
    ranked = with_row_number(
        counts_by_side,
        [F.desc("records"), "text_value"],
        "place",
        by=["column_name", "side"],
    )
    return ranked.groupBy(*keys).agg(
        *[
            F.expr(f"sum(IF(side = '{side}', records, 0)) AS records_{side}")
            for side in ("before", "after")
        ],
        *[
            F.expr(f"max(IF(side = '{side}', place, NULL)) AS rank_{side}")
            for side in ("before", "after")
        ],
    )


def build_country_catalogue(readings: DataFrame) -> DataFrame:
    """List each raw country name with its first reading's coordinates, record count and position in name order."""
    coords = [
        F.min_by(name, "row_id").alias(name) for name in ("latitude", "longitude")
    ]
    countries = (
        readings.filter("country IS NOT NULL")
        .groupBy("country")
        .agg(*coords, F.count("*").alias("records"))
    )
    return with_row_number(countries, ["country"], "list_position")


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw table in one row."""
    return overview(read_table(spark, data_dir, "observations"))


def missing_values_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each source column."""
    return missing_values(read_table(spark, data_dir, "observations"), SOURCE_COLUMNS)


def country_data_sufficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each country name has enough days of data for modelling."""
    return data_sufficiency(read_table(spark, data_dir, "observations"))


def data_sufficiency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the number of days of data per country in one row."""
    return sufficiency_summary(
        data_sufficiency(read_table(spark, data_dir, "observations"))
    )


def country_days_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = 30
) -> DataFrame:
    """Build an equal-width histogram of the number of days of data per country."""
    day_counts = data_sufficiency(read_table(spark, data_dir, "observations")).select(
        "total_days"
    )
    return equal_width_bins(materialize(day_counts), "total_days", bins)


def column_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source columns and their missing cells by data type."""
    return type_profile(read_table(spark, data_dir, "observations"), SOURCE_COLUMNS)


def numeric_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each numeric column."""
    return describe(read_table(spark, data_dir, "observations"), NUMERIC_COLUMNS)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all columns in one cheap pass, with approximate distinct counts and quartiles."""
    return sketch_profile(
        read_table(spark, data_dir, "observations"), SOURCE_COLUMNS, NUMERIC_COLUMNS
    )


def cleaning_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the frequencies of country names and conditions before and after cleaning."""
    return compare_cleaning_counts(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "country_fixes"),
    )


def country_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the countries available for backtesting, with their coordinates and record counts."""
    return build_country_catalogue(read_table(spark, data_dir, "observations"))
