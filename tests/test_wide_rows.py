"""Tests that codegen for wide DataFrames avoids running methods too large for the JVM to JIT-compile."""

from skyledger.plans.preparation.cleaning import prepare
from skyledger.session import HUGE_METHOD_LIMIT, tune_for_wide_rows
from skyledger.sources.tables import read_table


def get_huge_method_limit(df):
    return int(df.sparkSession.conf.get("spark.sql.codegen.hugeMethodLimit"))


def test_wide_row_tuning_leaves_data_and_caller_session_unchanged(spark):
    df = spark.range(5)
    tuned_df = tune_for_wide_rows(df)
    assert (
        tuned_df.collect() == df.collect() and tune_for_wide_rows(tuned_df) is tuned_df
    )
    assert (
        get_huge_method_limit(tuned_df) == HUGE_METHOD_LIMIT < get_huge_method_limit(df)
    )


def test_prepare_applies_huge_method_limit(spark, small_dir):
    assert (
        get_huge_method_limit(prepare(read_table(spark, small_dir, "observations")))
        == HUGE_METHOD_LIMIT
    )
