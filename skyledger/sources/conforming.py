"""Conform CSV files with varying layouts to the source schema.

Providers reorder, rename, add and omit columns, and some report only imperial units. Reading such
a file by position would silently put values into the wrong columns. Instead, each header is matched
once, and the resulting column positions are joined to every line of its file.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup_join
from skyledger.sources.feed import HEADER_PREFIX, cast_field_sql
from skyledger.sources.layouts import CsvFiles, split_fields_or_null_sql
from skyledger.sources.schemas import SOURCE_COLUMNS, SOURCE_TYPES
from skyledger.sources.scratch import materialize

REQUIRED_COLUMNS = ["country", "last_updated"]

_KM_PER_MILE = 1.609344
# (metric column, imperial column, scale, offset), where metric = (imperial - offset) * scale.
UNIT_CONVERSIONS = [
    ("temperature_celsius", "temperature_fahrenheit", 5 / 9, 32),
    ("wind_kph", "wind_mph", _KM_PER_MILE, 0),
    ("pressure_mb", "pressure_in", 33.8639, 0),
    ("precip_mm", "precip_in", 25.4, 0),
    ("feels_like_celsius", "feels_like_fahrenheit", 5 / 9, 32),
    ("visibility_km", "visibility_miles", _KM_PER_MILE, 0),
    ("gust_kph", "gust_mph", _KM_PER_MILE, 0),
]
# A single matching column name is not enough to detect a header, since a location may be called Sunrise.
_MIN_HEADER_MATCHES = 2


@dataclass(frozen=True)
class ConformedFiles:
    """CSV ``lines`` (``line_id``, ``file_name``, ``raw_line``) with each file's column mapping in ``headers``."""

    lines: DataFrame
    headers: DataFrame

    @classmethod
    def of(
        cls, lines: DataFrame, renames: Mapping[str, str] | None = None
    ) -> "ConformedFiles":
        """Match each file's first line to the source columns, ignoring case and punctuation.

        ``renames`` maps additional aliases to source columns. If two columns map to the same one, the first is used.
        A file without a header is read by position; one whose header lacks a required column is rejected.
        """
        if unknown := sorted(set((renames or {}).values()) - set(SOURCE_COLUMNS)):
            raise ValueError(f"not source columns: {', '.join(unknown)}")

        def resolve_name(name: Column) -> Column:
            alias_matches = [
                F.when(
                    _normalize_column_name(name)
                    == _normalize_column_name(F.lit(alias)),
                    target,
                )
                for alias, target in (renames or {}).items()
            ]
            return F.coalesce(*alias_matches, _normalize_column_name(name))

        files = CsvFiles.of(lines)
        expected = F.lit(SOURCE_COLUMNS)
        status = (
            F.when(F.isnull("names"), "broken_header")
            .when(
                F.size(F.array_intersect("meanings", expected)) < _MIN_HEADER_MATCHES,
                "by_position",
            )
            .when(
                F.size(F.array_except(F.lit(REQUIRED_COLUMNS), "meanings")) > 0,
                "lacks_required_column",
            )
            .otherwise("by_header")
        )
        classified = files.headers.withColumn(
            "meanings", F.transform("names", resolve_name)
        ).withColumn("status", status)
        defaults = {"header": F.lit(""), "names": expected, "meanings": expected}
        is_positional = F.col("status") == "by_position"
        header_columns = {
            name: F.when(is_positional, value).otherwise(F.col(name))
            for name, value in defaults.items()
        }
        return cls(files.lines, materialize(classified.withColumns(header_columns)))

    def layouts(self) -> DataFrame:
        """Return each file's ``status``, ``absent_columns``, ``ignored_columns`` and ``is_reordered`` flag."""
        expected = F.lit(SOURCE_COLUMNS)
        resolved = F.col("meanings")

        def is_ignored(_: Column, index: Column) -> Column:
            return ~F.array_contains(expected, resolved[index]) | (
                F.array_position(resolved, resolved[index]) <= index
            )

        return self.headers.select(
            "file_name",
            "status",
            F.array_except(expected, resolved).alias("absent_columns"),
            F.filter("names", is_ignored).alias("ignored_columns"),
            (
                F.array_intersect(resolved, expected)
                != F.array_intersect(expected, resolved)
            ).alias("is_reordered"),
        )

    def damaged(self) -> DataFrame:
        """Return malformed lines and all lines of rejected files, headers included, with the reason in ``damage``."""
        return (
            self._split()
            .filter("damage IS NOT NULL")
            .select("line_id", "file_name", "raw_line", "damage")
        )

    def readings(self, fill_gaps: bool = False) -> DataFrame:
        """Return ``line_id``, ``file_name``, the typed source columns and a ``converted_cells`` count per valid line.

        A column missing from a file is converted from its metric or imperial counterpart, or is null if there
        is none. With ``fill_gaps``, the same applies to individual values that are empty or non-numeric.
        """
        indexed_types = enumerate(SOURCE_TYPES.items())
        cast_exprs = [
            f"{cast_field_sql(f'get(fields, places[{i}])', dtype)} AS {name}"
            for i, (name, dtype) in indexed_types
        ]
        typed = (
            self._split()
            .filter("damage IS NULL")
            .selectExpr("line_id", "file_name", "places", *cast_exprs)
        )

        converted = {}
        for metric, imperial, scale, offset in UNIT_CONVERSIONS:
            for name, value in {
                metric: (F.col(imperial) - offset) * scale,
                imperial: F.col(metric) / scale + offset,
            }.items():
                is_absent = F.col("places")[SOURCE_COLUMNS.index(name)] < 0
                converted[name] = F.when(
                    F.isnull(name) if fill_gaps else is_absent, value
                )
        filled = {name: F.coalesce(name, value) for name, value in converted.items()}
        converted_count = sum(
            value.isNotNull().cast("int") for value in converted.values()
        )
        return typed.withColumns({**filled, "converted_cells": converted_count}).drop(
            "places"
        )

    def _split(self) -> DataFrame:
        indices = F.transform(
            F.lit(SOURCE_COLUMNS),
            lambda name: F.array_position("meanings", name).cast("int") - 1,
        )
        file_layouts = self.headers.withColumns(
            {"places": indices, "width": F.array_size("names")}
        )
        lines = lookup_join(
            self.lines,
            materialize(file_layouts.drop("names", "meanings")),
            ["file_name"],
            "line_id",
        )
        is_rejected = "status NOT IN ('by_header', 'by_position')"
        data_lines = lines.filter(
            f"{is_rejected} OR NOT (raw_line = header OR startswith(raw_line, '{HEADER_PREFIX}'))"
        )
        error_sql = f"""CASE WHEN {is_rejected} THEN status WHEN fields IS NULL THEN 'broken_quoting'
                          WHEN size(fields) != width THEN 'wrong_field_count' END AS damage"""
        # Wrapping the split in a generator stops the optimizer from inlining it into each downstream filter.
        with_fields = data_lines.selectExpr(
            "*", f"explode(array({split_fields_or_null_sql('raw_line')})) AS fields"
        )
        return with_fields.selectExpr("*", error_sql)


def _normalize_column_name(name: Column) -> Column:
    """Lowercase the name, collapse non-alphanumeric runs to one underscore and trim outer underscores."""
    return F.btrim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]+", "_"), F.lit("_"))
