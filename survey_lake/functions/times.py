"""Timestamp parsing and date arithmetic in UTC."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from survey_lake.functions import ColumnOrName, as_column

# The business time zone is a fixed offset from UTC, without daylight saving time.
BUSINESS_UTC_OFFSET = timedelta(hours=-3)

_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
_MINUTES_PATTERN = _DATE_PATTERN + r"[ T]\d\d:\d\d"
_SECONDS_PATTERN = _MINUTES_PATTERN + r":\d\d(\.\d+)?"

# Supported formats, most common first, each mapped to the suffix that makes it a full timestamp with a time zone.
_TIMESTAMP_SUFFIXES = {
    _SECONDS_PATTERN: "Z",
    _SECONDS_PATTERN + r"(Z|[+-]\d\d:\d\d)": "",
    _DATE_PATTERN: "T00:00:00Z",
    _MINUTES_PATTERN: ":00Z",
}


def parse_time(column: str) -> Column:
    """Parse the named ISO 8601 string column as a timestamp, assuming UTC if it has no offset; null if invalid.

    A plain cast would also accept keywords and time-only strings, and would use the session time zone.
    """
    trimmed_sql = f"trim({column})"
    suffix_cases = " ".join(
        rf"WHEN {trimmed_sql} RLIKE r'{pattern}\z' THEN '{suffix}'"
        for pattern, suffix in _TIMESTAMP_SUFFIXES.items()
    )
    return F.expr(
        f"try_cast({trimmed_sql} || CASE {suffix_cases} END AS TIMESTAMP_LTZ)"
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse a string as a date, returning null unless it is exactly ``yyyy-MM-dd``."""
    text = as_column(text)
    return F.when(text.rlike(rf"{_DATE_PATTERN}\z"), text.try_cast("date"))


def format_date(date_col: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return as_column(date_col).cast("string")


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def shift_timestamp(time: ColumnOrName, delta: timedelta) -> Column:
    """Shift a timestamp by a fixed duration. Spark's day intervals would depend on the session time zone."""
    return F.timestamp_micros(F.unix_micros(time) + micros(delta))


def periods_since_epoch(time: ColumnOrName, period: timedelta) -> Column:
    """Return the index of the fixed-length period containing ``time``. ``period`` must be a whole number of seconds."""
    return F.floor(F.unix_seconds(time) / period.total_seconds())


def utc_date(time: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        periods_since_epoch(time, timedelta(days=1)).cast("int")
    )


def truncate_to_utc_date(unit: str, time: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its UTC ``week`` (Monday), ``month``, ``quarter`` or ``year``."""
    return F.trunc(utc_date(time), unit)


def business_date(
    time: ColumnOrName, offset: timedelta = BUSINESS_UTC_OFFSET
) -> Column:
    """Return the date of a timestamp in the business time zone."""
    return utc_date(shift_timestamp(time, offset))
