"""Calendar attributes, period labels and timezone-naive timestamps."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def date_attributes(date_col: Column | str) -> dict[str, Column]:
    """Derive the date dimension's key and attributes from a date."""
    year, month, day_of_month = (
        part(date_col).cast("bigint") for part in (F.year, F.month, F.dayofmonth)
    )
    return {
        "date_key": year * 10_000 + month * 100 + day_of_month,
        "year": year,
        "month": month,
        "day": day_of_month,
        "quarter": F.quarter(date_col).cast("bigint"),
        "weekday": weekday_name(date_col),
    }


def parse_date_key(col_name: str = "date_key") -> Column:
    """Parse an eight-digit yyyyMMdd key into a date. Return null for invalid keys."""
    iso_date = F.regexp_replace(
        F.col(col_name).cast("string"), "(....)(..)(..)", "$1-$2-$3"
    )
    return F.when(
        F.col(col_name).between(10_000_000, 99_999_999), iso_date.try_cast("date")
    )


def ntz_epoch_seconds(col_name: str) -> Column:
    """Convert a ``timestamp_ntz`` to whole epoch seconds. ``timestampdiff`` would use the session time zone."""
    days = F.unix_date(F.col(col_name).cast("date")).cast("bigint")
    return ((days * 24 + F.hour(col_name)) * 60 + F.minute(col_name)) * 60 + F.second(
        col_name
    )


def weekday_name(date_col: Column | str) -> Column:
    """Return the full English weekday name of a date."""
    return F.get(F.lit(list(WEEKDAYS)), F.weekday(date_col))


def year_quarter_label(year: Column, quarter: Column) -> Column:
    """Format a year and quarter as a label such as ``2023-Q4``."""
    return F.concat(year.cast("string"), F.lit("-Q"), quarter.cast("string"))


def month_label(date_col: Column) -> Column:
    """Format a date as a year-month label such as ``2023-11``."""
    return F.substring_index(date_col.cast("string"), "-", 2)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit`` alone would shift it between the system and session time zones."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
