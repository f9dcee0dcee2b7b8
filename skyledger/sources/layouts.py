"""Per-file CSV schema inference: column names come from each file's header, and types from all its values.

Spark's built-in inference applies one header to all files, and a single invalid value turns a column
into a string. Here each file is read with its own header, and a type only has to match most values.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from skyledger.operators.joins import lookup_join
from skyledger.sources.feed import split_fields_sql, is_well_quoted_sql, cast_field_sql
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import local_table

# Strings that providers use for missing values.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")
# Types to try, in order. Columns that match none of them fall back to string.
CANDIDATE_TYPES = ["bigint", "double", "timestamp_ntz"]
EMPTY_COLUMN_TYPE = "double"
MIN_TYPE_MATCH_PERCENT = 90
MAX_COLUMNS = 10_000

_LINE_COLUMNS = ["line_id", "file_name"]
_COLUMN_KEY = ["file_name", "column_position"]
# A header may contain duplicate column names, which are matched across files by occurrence number.
_OCCURRENCE_SQL = "row_number() OVER (PARTITION BY file_name, column_name ORDER BY column_position) AS occurrence"


@dataclass(frozen=True)
class CsvFiles:
    """CSV ``lines`` (``line_id``, ``file_name``, ``raw_line``) with each file's ``header`` and column ``names``."""

    lines: DataFrame
    headers: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> "CsvFiles":
        """Parse each file's first non-empty line as its header; ``names`` is null if the quoting is malformed."""
        lines = lines.filter("raw_line != ''")
        headers = lines.groupBy("file_name").agg(
            F.min_by("raw_line", "line_id").alias("header")
        )
        return cls(
            lines,
            materialize(
                headers.withColumn("names", F.expr(split_fields_or_null_sql("header")))
            ),
        )

    def records(self) -> DataFrame:
        """Return ``line_id``, ``file_name`` and ``fields`` for non-header lines with the header's field count."""
        return (
            self._split()
            .filter("size(fields) = width")
            .select(*_LINE_COLUMNS, "fields")
        )

    def damaged(self) -> DataFrame:
        """Return the lines that cannot be parsed, with the reason in ``damage``."""
        error_sql = """CASE WHEN width IS NULL THEN 'broken_header' WHEN fields IS NULL THEN 'broken_quoting'
                         WHEN size(fields) != width THEN 'wrong_field_count' END AS damage"""
        return (
            self._split()
            .selectExpr(*_LINE_COLUMNS, "raw_line", error_sql)
            .filter("damage IS NOT NULL")
        )

    def column_types(
        self, min_match_percent: int = MIN_TYPE_MATCH_PERCENT
    ) -> DataFrame:
        """Return counts and the first types matching 100% and ``min_match_percent`` of values, per file and column."""
        cells = self.records().selectExpr(
            "file_name", "posexplode(fields) AS (place, field)"
        )
        counts = cells.groupBy("file_name", "place").agg(
            F.expr(f"count_if(field NOT IN {NULL_MARKERS}) AS value_count"),
            F.expr(f"count_if(field IN {NULL_MARKERS}) AS missing_count"),
            *[
                F.expr(f"count({cast_field_sql('field', dtype)}) AS fitting_{dtype}")
                for dtype in CANDIDATE_TYPES
            ],
        )

        def infer_type_sql(percent: int) -> str:
            cases = " ".join(
                f"WHEN 100 * fitting_{dtype} >= {percent} * value_count THEN '{dtype}'"
                for dtype in CANDIDATE_TYPES
            )
            return f"CASE WHEN value_count = 0 THEN '{EMPTY_COLUMN_TYPE}' {cases} ELSE 'string' END"

        mismatch_cases = " ".join(
            f"WHEN '{dtype}' THEN value_count - fitting_{dtype}"
            for dtype in CANDIDATE_TYPES
        )
        header_columns = self.headers.selectExpr(
            "file_name", "posexplode(names) AS (place, column_name)"
        )
        return (
            header_columns.join(counts, ["file_name", "place"], "left")
            .fillna(0)
            .selectExpr(
                "file_name",
                "place + 1 AS column_position",
                "column_name",
                f"{infer_type_sql(100)} AS strict_type",
                f"{infer_type_sql(min_match_percent)} AS inferred_type",
                "value_count",
                "missing_count",
                f"CASE inferred_type {mismatch_cases} ELSE 0 END AS misfit_count",
            )
        )

    def as_table(self, column_types: DataFrame, schema: StructType) -> DataFrame:
        """Cast the records to a ``merge_schemas`` schema; absent columns and missing or invalid values become null."""
        mappings = [
            (i, field.metadata["header"], field.metadata["occurrence"])
            for i, field in enumerate(schema)
        ]
        target_columns = local_table(
            self.lines.sparkSession,
            mappings,
            "target int, column_name string, occurrence int",
        )
        matched = column_types.selectExpr("*", _OCCURRENCE_SQL).join(
            target_columns, ["column_name", "occurrence"]
        )
        positions = F.expr(
            "map_from_entries(collect_list(struct(target, column_position))) AS positions"
        )
        indices_sql = f"transform(sequence(0, {len(schema)}), target -> positions[target] - 1) AS places"
        layouts = materialize(
            matched.groupBy("file_name")
            .agg(positions)
            .selectExpr("file_name", indices_sql)
        )
        cells_sql = f"transform(places, place -> IF(fields[place] IN {NULL_MARKERS}, NULL, fields[place]))"
        aligned = lookup_join(
            self.records(), layouts, ["file_name"], "line_id", "inner"
        ).withColumn("cells", F.expr(cells_sql))
        dtypes = [field.dataType.simpleString() for field in schema]
        typed = aligned.selectExpr(
            *_LINE_COLUMNS,
            *[cast_field_sql(f"cells[{i}]", dtype) for i, dtype in enumerate(dtypes)],
        )
        return typed.toDF(*_LINE_COLUMNS, *schema.names)

    def _split(self) -> DataFrame:
        field_counts = self.headers.selectExpr(
            "file_name", "header", "array_size(names) AS width"
        )
        lines = lookup_join(self.lines, field_counts, ["file_name"], "line_id").filter(
            "raw_line != header OR width IS NULL"
        )
        # Wrapping the split in a generator stops the optimizer from inlining it into each downstream filter.
        return lines.selectExpr(
            "*", f"explode(array({split_fields_or_null_sql('raw_line')})) AS fields"
        )


def split_fields_or_null_sql(line: str) -> str:
    return f"IF({is_well_quoted_sql(line)}, {split_fields_sql(line)}, NULL)"


def merge_schemas(column_types: DataFrame) -> StructType:
    """Merge the per-file inferred types into one schema, using the narrowest common type for each column.

    Integers widen to doubles, other conflicts fall back to string, and files with no values for a column
    are ignored. Names that are empty or collide case-insensitively get a numeric suffix; each field's
    metadata keeps the original name. Raises ``ValueError`` if there are more than ``MAX_COLUMNS`` columns.
    """
    file_type_sql = "IF(value_count > 0, inferred_type, NULL)"
    merged_type_sql = f"""CASE WHEN count({file_type_sql}) = 0 THEN '{EMPTY_COLUMN_TYPE}'
                      WHEN min({file_type_sql}) = max({file_type_sql}) THEN min({file_type_sql})
                      WHEN every({file_type_sql} IN ('bigint', 'double')) THEN 'double' ELSE 'string' END"""
    grouped = column_types.selectExpr("*", _OCCURRENCE_SQL).groupBy(
        "column_name", "occurrence"
    )
    merged_columns = (
        grouped.agg(
            F.expr(merged_type_sql), F.min(F.struct(*_COLUMN_KEY)).alias("first_seen")
        )
        .limit(MAX_COLUMNS + 1)
        .collect()
    )
    if len(merged_columns) > MAX_COLUMNS:
        raise ValueError(
            f"the headers name more than {MAX_COLUMNS} columns; do all files begin with one?"
        )

    fields, used_names = [], {"", *_LINE_COLUMNS}
    for header, occurrence, dtype, _ in sorted(
        merged_columns, key=lambda column: column.first_seen
    ):
        name = next(
            name
            for n in count(1)
            if (name := header if n == 1 else f"{header}_{n}").lower() not in used_names
        )
        used_names.add(name.lower())
        fields.append(
            StructField(
                name,
                DataType.fromDDL(dtype),
                metadata={"header": header, "occurrence": occurrence},
            )
        )
    return StructType(fields)
