"""Read input tables and create small DataFrames from Python values."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType

from skyledger.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table unchanged, preserving Parquet predicate pushdown on numeric columns."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and replace NaN with null, so that missing numbers have a single representation."""
    return nan_to_null(scan_table(spark, data_dir, name))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null at any nesting depth. NaN sorts above all numbers and propagates through averages."""
    return df.selectExpr(
        *[
            f"{_nan_to_null_sql(f'`{f.name}`', f.dataType)} AS `{f.name}`"
            for f in df.schema
        ]
    )


def _nan_to_null_sql(expr: str, dtype: DataType) -> str:
    if isinstance(dtype, DoubleType):
        return f"nanvl({expr}, NULL)"
    if "double" not in dtype.simpleString():
        return expr
    if isinstance(dtype, ArrayType):
        return f"transform({expr}, element -> {_nan_to_null_sql('element', dtype.elementType)})"
    fields = ", ".join(
        f"'{f.name}', {_nan_to_null_sql(f'{expr}.`{f.name}`', f.dataType)}"
        for f in dtype
    )
    return f"IF({expr} IS NULL, NULL, named_struct({fields}))"


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, e.g. of fitted coefficients, via Arrow so that scans need no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
