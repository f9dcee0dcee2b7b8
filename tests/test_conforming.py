"""Tests for conforming files with reordered, renamed, extra or missing columns. All lines, valid or not, are synthetic."""

import csv
import io
import random
from datetime import datetime

import pytest

from skyledger.plans.preparation.loading import conform_feed_files, import_observations
from skyledger.sources.conforming import ConformedFiles
from skyledger.sources.feed import classify_lines, parse_readings
from skyledger.sources.schemas import SOURCE_COLUMNS
from skyledger.sources.tables import read_table
from tests.comparing import assert_same_rows, collect_rounded_rows
from tests.tables import make_feed_line, make_table

NOON = "2025-01-31 12:00"
FILES = {
    "respelled": [
        "",
        '\N{BYTE ORDER MARK}Last Updated,note,COUNTRY,"air_quality_PM2.5",country, Wind (kph)',
        f'{NOON},x,"A, the",2.5,second,16.09344',
        f"{NOON},short",
        f'{NOON},"open,A,1,1,1',
    ],
    "imperial": [
        *["country,last_updated,temperature_fahrenheit,precip_in,precip_mm"] * 2,
        f"B,{NOON},212,1,n/a",
    ],
    "bare": [make_feed_line(country="C", location_name="Sunrise", last_updated=NOON)]
    * 2,
    "nameless": ["nation,last_updated,cloud", f"D,{NOON},3"],
    "broken": ['country,"last_updated', f"E,{NOON}"],
}
LINES = [
    {"file_name": name, "raw_line": line}
    for name, lines in FILES.items()
    for line in lines
]


def to_csv_line(fields):
    csv.writer(buffer := io.StringIO(), lineterminator="").writerow(fields)
    return buffer.getvalue()


def test_column_order_does_not_affect_readings(spark, small_dir):
    lines = (
        classify_lines(read_table(spark, small_dir, "feed_lines"))
        .filter("line_kind = 'reading'")
        .drop("line_kind")
    )
    column_orders, shuffled = {}, []
    for line_id, name, line in lines.collect():
        if name not in column_orders:
            column_orders[name] = random.Random(name).sample(
                range(len(SOURCE_COLUMNS)), len(SOURCE_COLUMNS)
            )
            header = to_csv_line(SOURCE_COLUMNS[i] for i in column_orders[name])
            shuffled.append(
                {"line_id": -len(column_orders), "file_name": name, "raw_line": header}
            )
        fields = next(csv.reader([line]))
        shuffled.append(
            {
                "line_id": line_id,
                "file_name": name,
                "raw_line": to_csv_line(fields[i] for i in column_orders[name]),
            }
        )
    readings = ConformedFiles.of(make_table(spark, "feed_lines", shuffled)).readings()
    assert len(column_orders) > 1
    assert_same_rows(readings.drop("converted_cells"), parse_readings(lines))


def test_import_applies_renames_and_converts_units_only_for_missing_columns(
    spark, tmp_path
):
    (path := tmp_path / "sent.csv").write_text(
        f"Temp °F,Nation,last_updated,precip_in,precip_mm\n32,D,{NOON},1,\n"
    )
    renames = {"nation": "country", "Temp °F": "temperature_fahrenheit"}
    imported = import_observations(spark, tmp_path, csv=str(path), renames=renames)
    actual = collect_rounded_rows(
        imported, "country", "last_updated", "temperature_celsius", "precip_mm"
    )
    assert actual == [("D", datetime(2025, 1, 31, 12), 0, None)]


def test_empty_input_yields_no_readings_and_unknown_rename_target_raises(spark):
    lines = make_table(spark, "feed_lines", [])
    assert ConformedFiles.of(lines).readings().isEmpty()
    with pytest.raises(ValueError, match="not source columns: warmth"):
        ConformedFiles.of(lines, {"temp": "warmth"})
