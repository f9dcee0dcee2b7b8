"""Tests for the corpus jobs: parity with the reference SQL, physical plans and the CLI."""

import re
import shutil

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from skyledger import cli
from skyledger.catalog import get_module_jobs
from skyledger.equivalents import equivalent_sql, has_equivalent_sql
from skyledger.llm import jobs
from skyledger.llm.token_files import read_tokens
from skyledger.sources.tables import table_path
from tests.comparing import assert_same_rows

JOBS = get_module_jobs(jobs)


@pytest.fixture(scope="module")
def flooded_dir(small_dir, tmp_path_factory):
    """Write a skewed sample corpus: a third of the rows duplicate one document, and some values are null or empty."""
    table = pq.read_table(table_path(small_dir, "documents"))
    corpus_dir = tmp_path_factory.mktemp("flooded")
    rows = table.to_pylist()
    rows += [
        rows[7] | {"doc_id": -n, "source": f"mirror{n % 12}"}
        for n in range(1, len(rows) // 2)
    ]
    for row, overrides in zip(
        rows[::9], [{"text": None}, {"text": ""}, {"source": None}, {"lang": None}] * 5
    ):
        row.update(overrides)
    pq.write_table(
        pa.Table.from_pylist(rows, table.schema), table_path(corpus_dir, "documents")
    )
    shutil.copyfile(
        table_path(small_dir, "benchmark"), table_path(corpus_dir, "benchmark")
    )
    return str(corpus_dir)


@pytest.mark.parametrize("name", list(filter(has_equivalent_sql, JOBS)))
def test_job_matches_reference_sql(large_spark, flooded_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{table_path(flooded_dir, table)}')"
            )
        assert_same_rows(
            JOBS[name](large_spark, flooded_dir),
            pa.table(connection.sql(equivalent_sql(name))),
        )


@pytest.mark.parametrize("name", ["boilerplate_removal", "source_mixture"])
def test_line_dedup_and_mixing_avoid_python_udfs_and_cross_joins(
    spark, small_dir, tmp_path, monkeypatch, name
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    JOBS[name](spark, small_dir).write.parquet(f"{tmp_path}/result")
    assert len(plans) > 2 and not re.search(
        "EvalPython|InArrow|InPandas|RDD|Cartesian|NestedLoop", "".join(plans)
    )


def test_cli_writes_shards_to_output_dir(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        ["token_shards", "--data-dir", small_dir, "--output-dir", str(tmp_path)], JOBS
    )
    assert (
        read_tokens(spark, str(tmp_path)).count()
        == pq.read_metadata(table_path(small_dir, "documents")).num_rows
    )
