"""Feed date parsing and calendar arithmetic, always in UTC."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from platelens.functions.reuse import reusable
from platelens.settings import as_utc

SECONDS_PER_DAY = 86_400

# Supported date formats. Years range from 1678 to 2261.
_YEAR = r"(?:167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])"
_TIME_OF_DAY = r"\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"
_ISO_DAY = rf"\A{_YEAR}-\d\d-\d\d\z"
_ISO_TIME = rf"\A{_YEAR}-\d\d-\d\d[T ]{_TIME_OF_DAY}{_ZONE}?\z"
_MONTH_FIRST = rf"\A(\d\d?)/(\d\d?)/({_YEAR})\z"
_YEAR_FIRST = rf"\A({_YEAR})/(\d\d?)/(\d\d?)\z"

# A window this long already covers every supported date.
_MAX_WINDOW_YEARS = 1000


@reusable
def to_instant(text: Column | str, formats: Sequence[str] = ()) -> Column:
    """Parse ``M/d/yyyy``, ``yyyy/M/d`` or an ISO date with optional time and zone to a timestamp.

    Unparseable values become null, and values without a time zone are treated as UTC.
    ``formats`` adds Spark datetime patterns, also parsed as UTC. The format is validated before
    casting, since a plain cast accepts ``12:30`` and ``2025``.
    """
    text = F.trim(text)
    slash_date = F.when(
        text.rlike(_MONTH_FIRST), F.regexp_replace(text, _MONTH_FIRST, "$3-$1-$2")
    ).when(text.rlike(_YEAR_FIRST), F.regexp_replace(text, _YEAR_FIRST, "$1-$2-$3"))
    built_in = (
        F.when(text.rlike(_ISO_DAY), day_start(text.try_cast("date")))
        .when(
            text.rlike(_ISO_TIME), _normalize_iso_timestamp(text).try_cast("timestamp")
        )
        .otherwise(day_start(slash_date.try_cast("date")))
    )
    custom = [
        F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{p} X"))
        for p in formats
    ]
    return F.coalesce(built_in, *custom)


def _normalize_iso_timestamp(iso_time: Column) -> Column:
    """Add missing seconds and default the zone to UTC, so Spark ignores the session time zone."""
    seconds_pos = len("yyyy-MM-dd HH:mm") + 1
    has_seconds = F.substring(iso_time, seconds_pos, 1) == ":"
    has_zone = iso_time.endswith("Z") | F.substring(iso_time, -len("+HH:mm"), 1).isin(
        "+", "-"
    )
    with_seconds = F.overlay(
        iso_time, F.when(has_seconds, "").otherwise(":00"), seconds_pos, 0
    )
    return F.concat(with_seconds, F.when(has_zone, "").otherwise("Z"))


def time_bucket(instant: Column | str, seconds: int) -> Column:
    """Return a timestamp's bucket index, counting ``seconds``-long intervals from the epoch."""
    return F.floor(F.unix_seconds(instant) / seconds)


@reusable
def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(instant, SECONDS_PER_DAY).cast("int"))


def day_start(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def format_utc_date(instant: Column | str) -> Column:
    """Format the UTC date of a timestamp as ``yyyy-MM-dd``."""
    return utc_day(instant).cast("string")


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a Spark timestamp literal, treating naive datetimes as UTC."""
    return F.lit(as_utc(dt))


def micros_of_day(dt: datetime) -> int:
    """Return a datetime's offset from midnight UTC in microseconds."""
    dt = as_utc(dt)
    midnight = dt.replace(hour=0, minute=0, second=0, microsecond=0)
    return (dt - midnight) // timedelta(microseconds=1)


@reusable
def years_before(as_of: datetime, years: Column | int) -> Column:
    """Subtract whole calendar years, keeping the time of day; 29 February may become the 28th."""
    months = F.least(F.lit(years), F.lit(_MAX_WINDOW_YEARS)) * -12
    midnight = day_start(F.add_months(F.lit(as_utc(as_of).date()), months))
    return F.timestamp_micros(F.unix_micros(midnight) + micros_of_day(as_of))
