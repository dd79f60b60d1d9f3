"""Date and time helpers. Timestamps are TIMESTAMP_NTZ in UTC, regardless of session time zone."""

from __future__ import annotations

import re
from datetime import UTC, date, datetime
from functools import cache
from zoneinfo import available_timezones

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    col,
    convert_timezone,
    current_timestamp,
    dayofmonth,
    dayofyear,
    floor,
    lit,
    make_date,
    month,
    regexp_extract,
    split,
    timestamp_add,
    trunc,
    try_make_timestamp,
    unix_micros,
    when,
    year,
)

# A cast alone would also accept '2024', '2024-1-5' and trailing text.
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"

# Matches the business date in a landing file's path.
_PATH_DATE_PATTERN = r"business_date=(\d{4}-\d{2}-\d{2})"


def parse_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD string as a date, returning null if it is invalid."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def date_from_path(path: Column | str) -> Column:
    """Extract the first business date from a file path, returning null if missing or invalid."""
    return parse_date(regexp_extract(path, _PATH_DATE_PATTERN, 1))


def date_from_name(name: str) -> date | None:
    """Extract the business date from a file name. Pure Python equivalent of `date_from_path`."""
    match = re.search(_PATH_DATE_PATTERN, name, re.ASCII)
    try:
        return match and date.fromisoformat(match[1])
    except ValueError:
        return None


def date_key(date_col: Column | str) -> Column:
    """Convert a date to a YYYYMMDD integer key."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def date_from_key(key: str) -> Column:
    """Convert a `date_key` column back to a date."""
    key_col = col(key)
    return make_date(floor(key_col / 10_000), floor(key_col / 100) % 100, key_col % 100)


def month_start(date_col: Column | str = "business_date") -> Column:
    """Truncate a date to the first day of its month, aliased as `month_start`."""
    return trunc(date_col, "month").alias("month_start")


def is_leap_year(date_col: Column | str) -> Column:
    """Return whether the date falls in a leap year."""
    return dayofyear(make_date(year(date_col), lit(12), lit(31))) == 366


def utc_timestamp(timestamp: datetime) -> Column:
    """Create a UTC timestamp literal. A naive `timestamp` is assumed to be UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the UTC timestamp of the current query, or of the micro-batch when streaming."""
    epoch = utc_timestamp(datetime(1970, 1, 1))
    return timestamp_add("MICROSECOND", unix_micros(current_timestamp()), epoch)


def hours_between(start: Column, end: Column) -> Column:
    """Return the hours between two TIMESTAMP_NTZ values, with microsecond precision."""
    return (end - start).cast("decimal(20,6)").cast("double") / 3600


def local_date(timestamp: Column | str, time_zone: Column) -> Column:
    """Convert a UTC timestamp to a date in an IANA time zone, or null if the zone is unknown."""
    # Check both: Spark also accepts offsets and abbreviations, and may not support every IANA zone.
    is_iana_zone = array_contains(split(lit(_zone_names()), ","), time_zone)
    zone_probe = try_make_timestamp(*[lit(1)] * 6, time_zone)
    local_timestamp = convert_timezone(lit("UTC"), time_zone, timestamp)
    return when(is_iana_zone & zone_probe.isNotNull(), local_timestamp.cast("date"))


@cache
def _zone_names() -> str:
    return ",".join(sorted(available_timezones()))
