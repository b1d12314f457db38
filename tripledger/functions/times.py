"""Date and timestamp parsing. Timestamps are wall-clock values with no time zone.

Strings are validated with a regex, reordered to ISO format and cast. Spark's own parser is more
lenient: it accepts signed years, three-digit hours and, depending on session config, other input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern and replacement for zero-padding a single-digit hour.
SHORT_HOUR_PATTERN = r" (\d):"
PADDED_HOUR_REPLACEMENT = " 0$1:"

PERIODS = ("day", "week", "month", "quarter", "year")

_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_OF_DAY_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]\d"

# MM-dd-yyyy H:mm, the format used by the recording app.
_TRIP_TIME_PATTERN = rf"^\d\d-\d\d-{_YEAR_PATTERN} {_TIME_OF_DAY_PATTERN}\z"
_ISO_MINUTE_PATTERN = (
    rf"^({_YEAR_PATTERN}-\d\d?-\d\d? {_TIME_OF_DAY_PATTERN})(?::[0-5]\d)?\z"
)
_LENIENT_DATE_PATTERN = (
    rf"^\s*+({_YEAR_PATTERN}(?:-\d\d?-\d\d?(?=[ T])|(?:-\d\d?){{0,2}}(?=\s*+\z)))"
)


def pad_hour(text: Column) -> Column:
    """Zero-pad single-digit hours: ``8:30`` becomes ``08:30``."""
    return F.regexp_replace(text, SHORT_HOUR_PATTERN, PADDED_HOUR_REPLACEMENT)


def _to_iso_date_string(text: Column) -> Column:
    return F.concat(text.substr(7, 4), F.lit("-"), text.substr(1, 5))


def trip_date(text: Column) -> Column:
    """Parse the date from a ``MM-dd-yyyy H:mm`` string; return null if invalid."""
    return F.when(
        text.rlike(_TRIP_TIME_PATTERN), _to_iso_date_string(text).try_cast("date")
    )


def trip_time(text: Column) -> Column:
    """Parse a ``MM-dd-yyyy H:mm`` string as ``timestamp_ntz``; return null if invalid."""
    iso_text = F.concat(_to_iso_date_string(text), text.substr(11, 6))
    return F.when(text.rlike(_TRIP_TIME_PATTERN), iso_text.try_cast("timestamp_ntz"))


def lenient_trip_time(text: Column) -> Column:
    """Parse like `trip_time`, but allow year-first dates, slashes, seconds and extra whitespace."""
    normalized = F.translate(F.trim(F.regexp_replace(text, r"[ \t]+", " ")), "/", "-")
    year_first = F.regexp_replace(normalized, r"^(\d\d?-\d\d?)-(\d{4}) ", "$2-$1 ")
    return F.regexp_extract(year_first, _ISO_MINUTE_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )


def loose_date(value: Column) -> Column:
    """Parse a ``yyyy-M-d`` date, ignoring a trailing time. A missing month or day defaults to 1."""
    return F.regexp_extract(value.cast("string"), _LENIENT_DATE_PATTERN, 1).try_cast(
        "date"
    )


def minutes_between(start: Column, end: Column) -> Column:
    """Return the whole wall-clock minutes between two ``timestamp_ntz`` values."""
    return (end - start).cast("interval minute").cast("bigint")


def period_start(timestamp: Column, period: str) -> Column:
    """Truncate a timestamp to the start date of its day, week, month, quarter or year."""
    if period not in PERIODS:
        raise ValueError(f"A period is one of {PERIODS}, not {period!r}.")
    return (
        F.to_date(timestamp)
        if period == "day"
        else F.trunc(F.to_date(timestamp), period)
    )


def period_start_epoch_day(timestamp: Column, period: str) -> Column:
    """Return `period_start` in epoch days, which unlike Python dates cover years 0 and 10000."""
    return F.unix_date(period_start(timestamp, period))


def weekday_number(day: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def is_weekend(day: Column) -> Column:
    """Return whether the day is a Saturday or a Sunday."""
    return weekday_number(day) >= 6
