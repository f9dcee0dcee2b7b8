"""Input table builders for tests. All names, lines and values are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.schemas import SOURCE_COLUMNS, TABLE_SCHEMAS
from skyledger.sources.tables import local_table, table_path

EDGE_CASE_NAMES = [
    "",
    " ",
    "\tPadded\N{NO-BREAK SPACE}",
    "ΟΔΟΣ",
    "a/b=c%20'\"",
    "\N{GRINNING FACE}land",
    "\N{FULLWIDTH TILDE}land",
]
EDGE_CASE_CONDITIONS = [
    "",
    " \t",
    "rain's nearby-rain 3rd",
    "ÉPAIS brûme",
    "\N{EM SPACE}ХМАРЕНЬ",
    "雨rain",
    "mist; " * 900,
]
BOUNDARY_COORDINATES = [
    (23.5, 0.0),
    (-35.0, 180.0),
    (55.0, -180.0),
    (66.5, 10.0),
    (90.0, 0.0),
    (-90.0, 179.9),
    (0.0, 0.0),
]


def read_pandas_table(data_dir: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(data_dir, table))


def make_feed_line(**fields: object) -> str:
    """Build a CSV line for one reading, leaving unspecified fields empty."""
    return ",".join(str(fields.get(name, "")) for name in SOURCE_COLUMNS)


def make_table(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame for an input table. IDs default to the 0-based row index and other columns to null."""
    id_column, *other_columns = local_table(spark, [], TABLE_SCHEMAS[table]).columns
    values = [
        (row.get(id_column, n), *map(row.get, other_columns))
        for n, row in enumerate(rows)
    ]
    return local_table(spark, values, TABLE_SCHEMAS[table])


def write_test_tables(spark: SparkSession, folder: Path, **tables: list[dict]) -> str:
    folder.mkdir(exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(
            make_table(spark, table, rows).toArrow(), table_path(folder, table)
        )
    return str(folder)


def write_edge_case_copy(
    data_dir: str, folder: Path, missing_number: float | None
) -> str:
    """Write shuffled copies of the tables with edge cases, missing values and skew (a third of rows on one key)."""
    rng = random.Random(7)
    for name in TABLE_SCHEMAS:
        table = pq.read_table(table_path(data_dir, name))
        rows, key_column = table.to_pylist(), table.column_names[0]
        for n, row in enumerate(
            _EDGE_CASE_GENERATORS.get(name, lambda *_: [])(rows, rng), start=1
        ):
            rows.append({**row, key_column: n})
        for row in rows:
            row.update(
                (column, None)
                for column in _NULLABLE_COLUMNS.get(name, [])
                if rng.random() < 0.004
            )
        if key_column == "request_id":
            rows += rng.choices(rows, k=20)
        rng.shuffle(rows)
        rows = [
            _mark_missing(row, pa.struct(table.schema), missing_number) for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), table_path(folder, name)
        )
    return str(folder)


def _mark_missing(
    value: object, data_type: pa.DataType, missing_number: float | None
) -> object:
    if value is None:
        return missing_number if pa.types.is_floating(data_type) else None
    if pa.types.is_struct(data_type):
        return {
            field.name: _mark_missing(value.get(field.name), field.type, missing_number)
            for field in data_type
        }
    if pa.types.is_list(data_type):
        return [
            _mark_missing(element, data_type.value_type, missing_number)
            for element in value
        ]
    return value


def _edge_case_readings(rows: list[dict], chance: random.Random) -> list[dict]:
    hot_key = {name: rows[0][name] for name in ("country", "latitude", "longitude")}
    overrides = [
        *[hot_key] * (len(rows) // 2),
        *[{"country": name, "location_name": "Shared"} for name in EDGE_CASE_NAMES],
        *[{"condition_text": text} for text in EDGE_CASE_CONDITIONS],
        *[
            {"country": "Edge", "latitude": latitude, "longitude": longitude}
            for latitude, longitude in BOUNDARY_COORDINATES
        ],
        *[
            {
                "country": "Edge",
                "last_updated": datetime(2025, 1, 10) + timedelta(minutes=m),
            }
            for m in (-1, 0, 0, 1)
        ],
        {"country": "Far", "latitude": 123.0, "longitude": -999.0},
        {
            "country": "Nowhere",
            "latitude": None,
            "temperature_celsius": None,
            "last_updated_epoch": -1,
        },
        dict.fromkeys(SOURCE_COLUMNS),
        dict.fromkeys(SOURCE_COLUMNS),
    ]
    return [{**chance.choice(rows), **override} for override in overrides] + [
        rows[5]
    ] * 200


def _edge_case_lines(rows: list[dict], chance: random.Random) -> list[dict]:
    key = {
        "country": "Edge",
        "location_name": "Rim",
        "last_updated": "2025-01-10 00:00",
    }
    lines = [
        make_feed_line(),
        make_feed_line(**key, temperature_celsius="-0.0"),
        make_feed_line(**key, temperature_celsius="0.0"),
        make_feed_line(
            **key,
            latitude="1e3",
            humidity="50.0",
            cloud="99999999999",
            uv_index='"3.5"',
            wind_kph=" 4"
        ),
        make_feed_line(
            **key, condition_text='" so-called ""dry"", rain "', timezone='""'
        ),
        make_feed_line(country="Edge", last_updated="2025-02-30 10:00"),
        make_feed_line(country='"unclosed'),
        make_feed_line() + ",",
    ]
    return [
        {"file_name": chance.choice(EDGE_CASE_NAMES), "raw_line": line}
        for line in lines
    ] + chance.choices(rows, k=40)


def _edge_case_responses(rows: list[dict], _: random.Random) -> list[dict]:
    dates = [str(date(2024, 6, 1) + timedelta(day)) for day in range(40)]
    daily_payloads = [
        {
            "dates": dates,
            "temperature_2m_mean": [0.0, None, 3.0],
            "cloud_cover_mean": [1.0] * 60,
        },
        {
            "dates": [None, "2024-06-31", " 2024-06-02", dates[5], dates[5]],
            "temperature_2m_mean": [1.0, 2.0, 3.0, 4.0, 5.0],
        },
        {"dates": None},
        {"dates": []},
    ]
    return [
        {
            **rows[0],
            "http_status": 200,
            "latitude": 0.0,
            "longitude": 0.0,
            "daily": daily,
        }
        for daily in daily_payloads
    ]


def _edge_case_forecast_requests(rows: list[dict], chance: random.Random) -> list[dict]:
    base_request = {
        "received_at": datetime(2025, 2, 20, 23, 59),
        "latitude": 10.0,
        "longitude": 10.0,
    }
    overrides = [
        *[
            {"latitude": latitude, "longitude": longitude}
            for latitude, longitude in BOUNDARY_COORDINATES
        ],
        *[
            {"start_date": text}
            for text in ("", "2025-2-1", "2025-02-01\n", "2023-02-29", "2024-02-29")
        ],
        *[
            {
                "history": [
                    {"humidity": float(day)} if day % 5 else None for day in range(n)
                ]
            }
            for n in (0, 1, 14, 20)
        ],
        {"latitude": -0.001, "longitude": 0.004, "start_date": "2024-07-01"},
        {"scenario": {}, "history": [{"cloud": 1.0}]},
        {"scenario": {"humidity": 101.0, "pressure_mb": 900.0, "uv_index": -1.0}},
    ]
    return [{**base_request, **override} for override in overrides] + [
        base_request
    ] * 30


def _edge_case_backtest_requests(rows: list[dict], chance: random.Random) -> list[dict]:
    base_request = {"received_at": datetime(2025, 3, 1), "start_date": "2025-01-10"}
    overrides = [
        *[
            {"latitude": latitude, "longitude": longitude, "end_date": "9999-12-31"}
            for latitude, longitude in BOUNDARY_COORDINATES
        ],
        *[
            {"country": "EDGE", "end_date": end}
            for end in (None, "", "2025-01-09", "2025-01-11")
        ],
        {"country": "Edge", "start_date": "2025-01-09", "end_date": "2025-01-10"},
        {"country": "Edge", "latitude": 90.5},
        {"country": "", "latitude": 1.0},
    ]
    return [{**base_request, **override} for override in overrides] + [rows[0]] * 20


def _edge_case_forecasts(rows: list[dict], chance: random.Random) -> list[dict]:
    overrides = [
        {"temps": None},
        {"temps": []},
        {"temps": [None, 0.0]},
        {"model_name": "lonely", "temps": [1.0]},
    ]
    return [{**chance.choice(rows), **override} for override in overrides] + [
        rows[0]
    ] * 150


_EDGE_CASE_GENERATORS = {
    "observations": _edge_case_readings,
    "feed_lines": _edge_case_lines,
    "archive_responses": _edge_case_responses,
    "forecast_requests": _edge_case_forecast_requests,
    "backtest_requests": _edge_case_backtest_requests,
    "issued_forecasts": _edge_case_forecasts,
}
_NULLABLE_COLUMNS = {
    "observations": SOURCE_COLUMNS,
    "issued_forecasts": ["country", "latitude", "temps"],
}
