"""Evaluation metrics that training jobs save alongside their models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import metrics


def _metric_columns() -> list[Column]:
    return [F.count("*").alias("samples"), metrics.mae(), metrics.rmse(), metrics.r2()]


def scores_by_split(predictions_df: DataFrame) -> dict[str, dict]:
    """Return the sample count, MAE, RMSE and R2 of ``predicted`` against ``actual`` for each split."""
    split_scores = (
        predictions_df.groupBy("split").agg(F.struct(*_metric_columns())).collect()
    )
    return {split: scores.asDict() for split, scores in split_scores}


def explode_windows(windows_df: DataFrame) -> DataFrame:
    """Explode each window into one row per ``horizon`` with its ``actual`` and ``predicted`` values."""
    exploded_df = windows_df.select(
        "*", F.posexplode(F.arrays_zip("targets", "predicted")).alias("_offset", "_day")
    )
    other_cols = [
        name for name in windows_df.columns if name not in ("targets", "predicted")
    ]
    return exploded_df.selectExpr(
        *other_cols,
        "_offset + 1 AS horizon",
        "_day.targets AS actual",
        "_day.predicted AS predicted",
    )


def window_scores(windows_df: DataFrame) -> dict[str, dict]:
    """Return the metrics for each split, both overall and per forecast horizon."""
    rollup_df = (
        explode_windows(windows_df)
        .rollup("split", "horizon")
        .agg(F.struct(*_metric_columns()))
        .filter("split IS NOT NULL")
    )
    report: dict[str, dict] = {}
    for split, horizon, scores in sorted(
        rollup_df.collect(), key=lambda row: (row.split, row.horizon or 0)
    ):
        report.setdefault(split, {})[
            f"day_{horizon}" if horizon else "overall"
        ] = scores.asDict()
    return report
