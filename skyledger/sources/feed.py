"""Parse CSV readings line by line so that one malformed line never fails a whole file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.ranking import with_row_number
from skyledger.sources.schemas import SOURCE_COLUMNS, SOURCE_TYPES

HEADER_PREFIX = "country,location_name,"

# Spark's CSV reader silently repairs malformed quoting; the feed must report it, hence these patterns.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,"]*+),'
_LINE_PATTERN = rf"^(?:{_FIELD_PATTERN}){{{len(SOURCE_COLUMNS)}}}\z"

# Accepted format for each data type; anything else is parsed as null.
_TYPE_PATTERNS = {
    "double": "-?[0-9]+([.][0-9]+)?",
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "timestamp_ntz": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}",
}


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ``raw_line`` as CSV text partitioned by ``file_name``; very large files are split into part files."""
    keyed_lines = lines.select(
        F.concat(F.lit("name-"), F.url_encode("file_name")).alias("file"), "raw_line"
    )
    keyed_lines.hint("rebalance", "file").write.partitionBy("file").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name`` and ``raw_line`` from a directory of plain CSV files or ``write_lines`` output."""
    lines = spark.read.text(path)
    name_sql = (
        "url_decode(substr(file, length('name-') + 1))"
        if "file" in lines.columns
        else "_metadata.file_name"
    )
    return lines.selectExpr(f"{name_sql} AS file_name", "value AS raw_line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain CSV files as ``line_id``, ``file_name`` and ``raw_line``, numbered in file and line order."""
    order_by = ["file_path", "file_block_start", "place"]
    lines = spark.read.text(path).selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS place",
        "value",
    )
    return with_row_number(lines, order_by, "line_id").selectExpr(
        "line_id", "file_path AS file_name", "value AS raw_line"
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_kind``: 'skipped' (empty or a header), 'reading' or 'damaged'."""
    line = F.col("raw_line")
    line_kind = (
        F.when((line == "") | line.startswith(HEADER_PREFIX), "skipped")
        .when(F.concat(line, F.lit(",")).rlike(_LINE_PATTERN), "reading")
        .otherwise("damaged")
    )
    return lines.withColumn("line_kind", line_kind)


def get_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with malformed quoting or the wrong number of fields."""
    return classify_lines(lines).filter("line_kind = 'damaged'").drop("line_kind")


def parse_readings(lines: DataFrame) -> DataFrame:
    """Parse the valid lines, replacing ``raw_line`` with the typed source columns."""
    valid_lines = (
        classify_lines(lines)
        .filter("line_kind = 'reading'")
        .withColumn("_fields", F.expr(split_fields_sql("raw_line")))
    )
    indexed_types = enumerate(SOURCE_TYPES.items())
    cast_exprs = [
        f"{cast_field_sql(f'get(_fields, {i})', dtype)} AS {name}"
        for i, (name, dtype) in indexed_types
    ]
    return valid_lines.selectExpr(
        *[name for name in lines.columns if name != "raw_line"], *cast_exprs
    )


def is_well_quoted_sql(line: str) -> str:
    """Build a SQL predicate that checks that quotes only enclose whole fields, regardless of field count."""
    return rf"""(NOT contains({line}, '"') OR ({line} || ',') RLIKE r'^(?:{_FIELD_PATTERN})*+\z')"""


def split_fields_sql(line: str) -> str:
    """Build SQL that splits a correctly quoted line into unquoted fields."""
    unquote_sql = """IF(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return f"""IF(contains({line}, '"'),
                  transform(regexp_extract_all({line} || ',', '{_FIELD_PATTERN}'), field -> {unquote_sql}),
                  split({line}, ','))"""


def cast_field_sql(field: str, dtype: str) -> str:
    """Build SQL that casts ``field`` to ``dtype``, yielding null if it is empty or not in the accepted format."""
    if dtype == "string":
        return f"nullif({field}, '')"
    cast_sql = rf"IF({field} RLIKE r'^{_TYPE_PATTERNS[dtype]}\z', try_cast({field} AS {dtype}), NULL)"
    # Adding zero normalizes -0.0 to 0.0, so that equal readings are also byte-identical.
    return f"{cast_sql} + 0D" if dtype == "double" else cast_sql
