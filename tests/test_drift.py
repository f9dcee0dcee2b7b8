"""Tests for data drift detection on incoming files. All values are synthetic."""

from skyledger.plans.quality.drift import drift_report
from skyledger.sources.tables import local_table
from tests.comparing import collect_rounded_rows

FILES = {
    "alike": [n + 0.5 for n in range(100)],
    "below all": [-999.0] * 3,
    "blank": [None] * 2,
    "just a tenth": [float(n) for n in range(10, 110)] * 20,
    "one value": [30.0, None],
    "shifted": [float(n) for n in range(11, 111)] * 20,
}


def run_drift_report(spark, baseline_values):
    rows = [(name, value) for name, values in FILES.items() for value in values]
    incoming_df = local_table(spark, rows, "file_name string, x double")
    return drift_report(
        incoming_df, local_table(spark, zip(baseline_values), "x double"), ["x"], 0.1
    ).drop("column_name")


def test_drift_must_be_both_large_and_significant(either_spark):
    assert collect_rounded_rows(
        run_drift_report(
            either_spark, [float(n) for n in range(100)] * 9 + [None] * 100
        )
    ) == [
        ("alike", 100, 900, 0, 10, 0.01, False),
        ("below all", 3, 900, 0, 10, 1, True),
        ("blank", 0, 900, 100, 10, None, None),
        ("just a tenth", 2000, 900, 0, 10, 0.1, False),
        ("one value", 1, 900, 50, 10, 0.69, False),
        ("shifted", 2000, 900, 0, 10, 0.11, True),
    ]


def test_empty_baseline_yields_null_drift_metrics(spark):
    columns = ["baseline_count", "baseline_missing_pct", "ks_statistic", "is_drifted"]
    assert collect_rounded_rows(run_drift_report(spark, []), *columns) == [
        (0, None, None, None)
    ] * len(FILES)
