"""Flatten stored responses from the external weather archive into daily records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.calendar import parse_strict_date
from skyledger.operators.dedupe import keep_last
from skyledger.sources.schemas import ARCHIVE_ARRAYS

ARCHIVE_POINT_KEY = ["archive_latitude", "archive_longitude"]


def archive_days(responses: DataFrame) -> DataFrame:
    """Return one row per location and date, with all values from the latest successful response containing it.

    Failed requests and unparseable dates are skipped; a missing or short array yields nulls.
    """
    array_exprs = [
        f"coalesce(daily.{array}, array()) AS {measure}"
        for measure, array in ARCHIVE_ARRAYS.items()
    ]
    coordinates = ["latitude", "longitude"]
    candidates = (
        responses.filter("http_status = 200")
        .selectExpr(*coordinates, "response_id", "daily.dates AS dates", *array_exprs)
        .select(
            *coordinates,
            "response_id",
            F.posexplode(F.arrays_zip("dates", *ARCHIVE_ARRAYS)).alias("place", "day"),
        )
        .select(
            *coordinates,
            parse_strict_date("day.dates").alias("archive_date"),
            "response_id",
            "place",
            "day.*",
        )
        .filter("archive_date IS NOT NULL")
        .drop("dates")
    )
    return keep_last(
        candidates, [*coordinates, "archive_date"], "response_id", "place"
    ).drop("place")


def with_archive_point(requests: DataFrame) -> DataFrame:
    """Add the archive join key: the request's coordinates rounded to two decimal places."""
    return requests.withColumns(
        dict(
            zip(ARCHIVE_POINT_KEY, [F.bround("latitude", 2), F.bround("longitude", 2)])
        )
    )


def rename_archive_coordinates(days: DataFrame) -> DataFrame:
    """Rename the coordinate columns to match the join key added by ``with_archive_point``."""
    return days.withColumnsRenamed(
        dict(zip(["latitude", "longitude"], ARCHIVE_POINT_KEY))
    )
