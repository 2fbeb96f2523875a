"""Map a feed's headers to the thirteen logical fields, using only its schema."""

import re
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platelens.errors import FeedError
from platelens.functions.text import strip

# Normalized header aliases for each field, in order of preference. A field map takes precedence.
ALIASES = {
    "id": (),
    "name": (
        "premise_name",
        "establishmentname",
        "businessname",
        "name",
        "establishment_name",
    ),
    "address": ("establishment_address", "address", "address1", "location_address"),
    "lat": ("latitude", "lat", "_lat"),
    "lon": ("longitude", "lon", "long", "_lon"),
    "inspection_date": (
        "inspection_date",
        "inspectiondate",
        "date",
        "inspection_date_time",
    ),
    "result": ("result", "outcome", "status"),
    "violation": (
        "infraction_details",
        "details",
        "violation_description",
        "violation",
    ),
    "action": ("action", "notice"),
    "severity": ("severity", "severity_category"),
    "infraction_code": (
        "infraction_code",
        "code",
        "infractioncode",
        "infraction_code_id",
        "infractionid",
        "code_id",
    ),
    "critical_cnt": (
        "critical_infractions",
        "critical",
        "criticalcount",
        "infractions_critical",
    ),
    "noncritical_cnt": (
        "noncritical_infractions",
        "non_critical",
        "noncriticalcount",
        "infractions_noncritical",
    ),
}
FIELDS = tuple(ALIASES)
REQUIRED_FIELDS = ("name", "address", "inspection_date", "result")

# Default values for fields missing from the feed. Fields not listed default to null.
FIELD_DEFAULTS = {
    "violation": "",
    "action": "",
    "severity": "",
    "infraction_code": "",
    "critical_cnt": "0",
    "noncritical_cnt": "0",
}

# Row lineage columns, passed through field mapping when the feed has them.
PROVENANCE_COLUMNS = ("src_seq", "delivered_at", "establishment_id")

_NOT_ALPHANUMERIC = "[^a-z0-9]+"


def clean_header(header: str) -> str:
    """Normalize a header: ``' Fine ($)'`` becomes ``'fine_'``."""
    return re.sub(_NOT_ALPHANUMERIC, "_", header.strip().lower())


def clean_header_column(header: Column) -> Column:
    """Apply the ``clean_header`` normalization to headers stored as column values."""
    return F.regexp_replace(F.lower(strip(header)), _NOT_ALPHANUMERIC, "_")


def header_column(header: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + header.replace("`", "``") + "`")


def clean_headers(raw: DataFrame) -> DataFrame:
    """Normalize all column names, raising ``FeedError`` if any of them collide."""
    normalized = [clean_header(header) for header in raw.columns]
    name_counts = Counter(normalized)
    collisions = [
        header for header, name in zip(raw.columns, normalized) if name_counts[name] > 1
    ]
    if collisions:
        raise FeedError(f"these headers clash once cleaned: {collisions}")
    return raw.toDF(*normalized)


def get_candidate_headers(field: str, field_map: Mapping[str, str] | None) -> list[str]:
    """Return the normalized headers that can map to a field, in order of preference."""
    return [
        header for header in ((field_map or {}).get(field), *ALIASES[field]) if header
    ]


def bind_fields(
    feed: DataFrame,
    field_map: Mapping[str, str] | None = None,
    passthrough: Sequence[str] = PROVENANCE_COLUMNS,
) -> DataFrame:
    """Select each field's first matching column as a string, plus any ``passthrough`` columns."""
    feed_columns = set(feed.columns)
    selected = [F.col(column) for column in passthrough if column in feed_columns]
    for field in FIELDS:
        matches = [
            header
            for header in get_candidate_headers(field, field_map)
            if header in feed_columns
        ]
        if matches:
            selected.append(header_column(matches[0]).cast("string").alias(field))
    return feed.select(*selected)


def require_fields(mapped: DataFrame) -> DataFrame:
    """Raise ``FeedError`` if the name, address, date or result column is missing."""
    missing = [field for field in REQUIRED_FIELDS if field not in mapped.columns]
    if missing:
        raise FeedError(
            f"no column for {', '.join(missing)}; name one in the field map"
        )
    return mapped


def add_default_fields(mapped: DataFrame) -> DataFrame:
    """Add missing optional fields with their defaults. Nulls in existing columns are preserved."""
    missing = [field for field in FIELDS if field not in mapped.columns]
    return mapped.withColumns(
        {f: F.lit(FIELD_DEFAULTS.get(f)).cast("string") for f in missing}
    )


def conform_feed(
    raw: DataFrame, field_map: Mapping[str, str] | None = None
) -> DataFrame:
    """Conform a feed with recognized headers to the canonical schema of thirteen string fields."""
    return add_default_fields(
        require_fields(bind_fields(clean_headers(raw), field_map))
    )
