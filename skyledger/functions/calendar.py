"""Date and time expressions and cyclical encodings, all independent of the session time zone."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_PARTS = [
    "month",
    "day_of_month",
    "day_of_week",
    "day_of_year",
    "quarter",
    "is_weekend",
]
DAY_CYCLES = [
    "month_sin",
    "month_cos",
    "day_sin",
    "day_cos",
    "day_of_year_sin",
    "day_of_year_cos",
]
TIME_CYCLES = [
    "month_sin",
    "month_cos",
    "day_year_sin",
    "day_year_cos",
    "hour_sin",
    "hour_cos",
]


def parse_strict_date(text: str) -> Column:
    """Parse ``text`` strictly as yyyy-MM-dd, returning null for invalid dates and other formats."""
    pattern = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"
    return F.expr(f"IF({text} RLIKE r'{pattern}', try_cast({text} AS date), NULL)")


def epoch_to_utc_timestamp(epoch_seconds: str) -> Column:
    """Convert Unix epoch seconds to a ``TIMESTAMP_NTZ`` in UTC, or null outside years 1 to 9999."""
    return F.expr(
        f"""IF({epoch_seconds} BETWEEN -62135596800 AND 253402300799,
               TIMESTAMP_NTZ '1970-01-01' + {epoch_seconds} * INTERVAL 1 SECOND, NULL)"""
    )


def day_name(date: Column | str) -> Column:
    """Return the English weekday name."""
    return F.date_format(date, "EEEE")


def cyclical_encoding_sql(prefix: str, value: str, period: float) -> dict[str, str]:
    """Return ``cyclical_encoding`` as SQL strings, for use inside higher-order array functions."""
    angle = f"{math.tau}D * {value} / {period}"
    return {f"{prefix}_sin": f"sin({angle})", f"{prefix}_cos": f"cos({angle})"}


def cyclical_encoding(prefix: str, value: str, period: float) -> dict[str, Column]:
    """Encode a periodic value as ``<prefix>_sin`` and ``<prefix>_cos``, which are continuous across periods."""
    return {
        feature: F.expr(sql)
        for feature, sql in cyclical_encoding_sql(prefix, value, period).items()
    }


def day_features_sql(date: str) -> dict[str, str]:
    """Return ``day_features`` as SQL strings, for use inside higher-order array functions."""
    return {
        "month": f"month({date})",
        "day_of_month": f"dayofmonth({date})",
        "day_of_week": f"weekday({date})",
        "day_of_year": f"dayofyear({date})",
        "week_of_year": f"weekofyear({date})",
        "quarter": f"quarter({date})",
        "is_weekend": f"int(weekday({date}) >= 5)",
        **cyclical_encoding_sql("month", f"month({date})", 12),
        **cyclical_encoding_sql("day", f"weekday({date})", 7),
        **cyclical_encoding_sql("day_of_year", f"dayofyear({date})", 365),
    }


def day_features(date: str) -> dict[str, Column]:
    """Return date parts and their cyclical encodings. Monday is day 0 and weeks are ISO weeks."""
    return {feature: F.expr(sql) for feature, sql in day_features_sql(date).items()}


def time_features(
    timestamp: str, year_days: int = 365, missing_hour: int | None = None
) -> dict[str, Column]:
    """Return the month, day of year and hour of a timestamp, with their cyclical encodings."""
    hour = (
        f"hour({timestamp})"
        if missing_hour is None
        else f"coalesce(hour({timestamp}), {missing_hour})"
    )
    return {
        "month": F.month(timestamp),
        "day_of_year": F.dayofyear(timestamp),
        "hour": F.expr(hour),
        **cyclical_encoding("month", f"month({timestamp})", 12),
        **cyclical_encoding("day_year", f"dayofyear({timestamp})", year_days),
        **cyclical_encoding("hour", hour, 24),
    }
