"""Date and time expressions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadloom.functions.numbers import parse_as

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_SLASH_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the timestamp's bucket index, counting buckets of width `seconds` from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY_SECONDS).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * DAY_SECONDS)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.timestamp_seconds(time_bucket(timestamp, HOUR_SECONDS) * HOUR_SECONDS)


def format_utc_minute(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC with minute precision, e.g. '2026-03-05 14:07'."""
    utc_ntz = F.timestamp_add(
        "MINUTE", time_bucket(timestamp, 60), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.substring_index(utc_ntz.cast("string"), ":", 2)


def parse_iso_date(text: Column) -> Column:
    """Parse a yyyy-mm-dd date. Return null for other formats and invalid dates."""
    return parse_as(text, _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}", "date")


def hand_typed_date(text: Column | str) -> Column:
    """Parse the first ten characters as year-month-day, falling back to month/day/year, then day/month/year."""
    prefix = F.substring(text, 1, 10)
    candidates = (
        F.regexp_replace(prefix, _SLASH_DATE_PATTERN, replacement)
        for replacement in ("$3-$1-$2", "$3-$2-$1")
    )
    return F.coalesce(
        *(
            parse_as(candidate, _YEAR_PATTERN + "-[0-9]{1,2}-[0-9]{1,2}", "date")
            for candidate in candidates
        )
    )


def age_in_days(day: Column | str, as_of: datetime) -> Column:
    """Return the number of days from `day` to the run date, or 0 if `day` is null or later."""
    return F.greatest(F.datediff(F.lit(_run_date(as_of)), day), F.lit(0))


def days_before(as_of: datetime, days: Column) -> Column:
    """Subtract `days` from the run date. Return null if the result falls outside the years 1 to 9999."""
    run_date = _run_date(as_of)
    return F.when(
        days.between((run_date - date.max).days, (run_date - date.min).days),
        F.date_sub(F.lit(run_date), days),
    )


def _run_date(as_of: datetime) -> date:
    return as_of.astimezone(UTC).date()
