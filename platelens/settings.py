"""Build configuration."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone

# Default as-of timestamp and lookback window for the named queries.
REPORT_TIME = datetime(2025, 8, 29, 12, tzinfo=timezone.utc)
WINDOW_YEARS = 2

FAIL = "fail"
QUARANTINE = "quarantine"
MODES = (FAIL, QUARANTINE)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC, treating naive values as UTC rather than local time."""
    if timestamp.tzinfo is None:
        return timestamp.replace(tzinfo=timezone.utc)
    return timestamp.astimezone(timezone.utc)


@dataclass(frozen=True)
class BuildSettings:
    """Settings for building a release from a single feed.

    Attributes:
        as_of: Timestamp used as the current time. Passing it in makes reruns reproducible.
        years: Calendar years of inspections to keep; 0 or less keeps all.
        field_map: Preferred normalized header for each logical field.
        mode: How to handle a row with no name or address: ``fail`` aborts the build and
            ``quarantine`` separates the row from the valid ones.
        date_formats: Fallback Spark datetime patterns for dates that match no built-in format.
    """

    as_of: datetime
    years: int = 0
    field_map: Mapping[str, str] = field(default_factory=dict)
    mode: str = FAIL
    date_formats: tuple[str, ...] = ()

    def __post_init__(self):
        if self.mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, not {self.mode!r}")
