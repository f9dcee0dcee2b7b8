"""Detect per-column distribution drift between newly landed files and the stored readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import EPSILON, percent
from skyledger.operators.drift import ks_statistics
from skyledger.sources.feed import parse_readings
from skyledger.sources.schemas import NUMERIC_COLUMNS
from skyledger.sources.scratch import materialize
from skyledger.sources.workspace import Workspace

MONITORED_COLUMNS = [name for name in NUMERIC_COLUMNS if name != "last_updated_epoch"]
MIN_DRIFT = 0.1
# Critical value of the Kolmogorov distribution at the 5% significance level.
KS_CRITICAL = 1.36


def drift_report(
    incoming: DataFrame, baseline: DataFrame, columns: Sequence[str], min_drift: float
) -> DataFrame:
    """Report incoming and baseline counts and null percentages, the KS statistic and a drift flag per file and column.

    Drift must be statistically significant and exceed ``min_drift``: tiny differences are significant in
    large files, while sampling noise alone produces large differences in small files.
    """

    def compute_completeness(
        df: DataFrame, group_by: Sequence[str], count_col: str, missing_col: str
    ) -> DataFrame:
        counts = F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"), F.count(name).alias(count_col)
                )
                for name in columns
            ]
        )
        per_column = df.groupBy(*group_by).agg(
            F.count("*").alias("rows"), F.inline(counts)
        )
        return per_column.withColumn(
            missing_col, percent(F.col("rows") - F.col(count_col), "rows")
        ).drop("rows")

    join_keys = ["file_name", "column_name"]
    baseline_completeness = compute_completeness(
        baseline, [], "baseline_count", "baseline_missing_pct"
    )
    report = (
        compute_completeness(incoming, ["file_name"], "value_count", "missing_pct")
        .join(F.broadcast(baseline_completeness), "column_name")
        .join(
            ks_statistics(incoming, "file_name", baseline, columns), join_keys, "left"
        )
    )
    critical_value = f"{KS_CRITICAL}D * sqrt(try_divide(1, value_count) + try_divide(1, baseline_count))"
    is_drifted = f"ks_statistic - greatest({min_drift}D, {critical_value}) >= {EPSILON} AS is_drifted"
    metric_columns = [
        "value_count",
        "baseline_count",
        "missing_pct",
        "baseline_missing_pct",
        "ks_statistic",
    ]
    return report.selectExpr(*join_keys, *metric_columns, is_drifted)


def feed_drift_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_drift: float = MIN_DRIFT,
) -> DataFrame:
    """Compare the distribution and null percentage of every measure in each landed file with the stored readings."""
    workspace = Workspace(spark, data_dir, output_dir)
    incoming = materialize(
        parse_readings(workspace.source("feed_lines")).select(
            "file_name", *MONITORED_COLUMNS
        )
    )
    return workspace.save(
        "feed_drift",
        drift_report(
            incoming, workspace.source("observations"), MONITORED_COLUMNS, min_drift
        ),
    )
