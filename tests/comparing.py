"""Helpers for comparing results with DuckDB: exactly for keys and text, and within a tolerance for floats."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyledger.equivalents import equivalent_sql
from skyledger.sources.schemas import TABLE_SCHEMAS
from skyledger.sources.tables import table_path


def expected_rows(name: str, data_dir: str) -> pa.Table:
    """Run the reference SQL query ``name`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{table_path(data_dir, table)}')"
            )
        return pa.table(connection.sql(equivalent_sql(name)))


def expected_frame(name: str, data_dir: str) -> pd.DataFrame:
    return expected_rows(name, data_dir).to_pandas()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples of the given columns, or of all columns by default."""
    return [tuple(row) for row in df.select(*columns or ["*"]).collect()]


def collect_rounded_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Like ``collect_rows``, but sort rows and recursively round floats to six decimals to compare with literals."""

    def round_floats(value: object) -> object:
        if isinstance(value, tuple | list):
            return (tuple if isinstance(value, tuple) else list)(
                map(round_floats, value)
            )
        return round(value, 6) if isinstance(value, float) else value

    selected_df = df.select(*columns or ["*"])
    return [
        round_floats(row)
        for row in selected_df.coalesce(1)
        .sortWithinPartitions(*selected_df.columns)
        .collect()
    ]


def run_jobs(**jobs: Callable[[], DataFrame]) -> dict[str, pd.DataFrame]:
    """Run the jobs concurrently and return their results as pandas DataFrames, keyed by job name."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return dict(
            zip(jobs, pool.map(lambda job: job().toArrow().to_pandas(), jobs.values()))
        )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual, expected = _sorted(actual), _sorted(expected)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _sorted(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    exact_keys = {
        field.name: table[field.name]
        for field in scalar_fields
        if not pa.types.is_floating(field.type)
    }
    rounded_keys = {
        field.name: pc.round(table[field.name], 6)
        for field in scalar_fields
        if pa.types.is_floating(field.type)
    }
    sort_keys = pa.table(exact_keys | rounded_keys)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _assert_same_values(actual: pa.Array, expected: pa.Array, name: str) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_struct(actual.type):
        assert actual.type.names == expected.type.names
        for field, actual_values, expected_values in zip(
            actual.type.names, actual.flatten(), expected.flatten()
        ):
            _assert_same_values(actual_values, expected_values, f"{name}.{field}")
    elif pa.types.is_list(actual.type):
        assert (
            actual.value_lengths().to_pylist() == expected.value_lengths().to_pylist()
        ), f"lengths differ in {name}"
        _assert_same_values(actual.flatten(), expected.flatten(), f"{name}[]")
    elif pa.types.is_floating(actual.type):
        actual_values, expected_values = (
            values.cast(pa.float64()).to_numpy(zero_copy_only=False)
            for values in (actual, expected)
        )
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=1e-9, atol=1e-9, err_msg=name
        )
    else:
        assert actual.equals(expected.cast(actual.type)), f"values differ in {name}"
