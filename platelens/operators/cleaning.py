"""Parse string fields into typed inspection rows, without shuffling or deduplicating."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platelens.functions.dates import format_utc_date, to_instant, years_before
from platelens.functions.identity import premise_id
from platelens.functions.labels import canonical_result
from platelens.functions.numbers import to_count, to_number
from platelens.functions.text import is_blank, null_to_empty
from platelens.operators.fields import clean_header, conform_feed, header_column
from platelens.plans.staging import compute_once

DETAIL_COLUMNS = ("violation", "action", "severity", "code")
INSPECTION_COLUMNS = (
    "premise_id",
    "name",
    "address",
    "inspection_date",
    "result",
    *DETAIL_COLUMNS,
    "critical_cnt",
    "noncritical_cnt",
)

# Maps each column of the four-column export to its normalized source header.
SLIM_HEADERS = {
    "name": "establishment_name",
    "address": "establishment_address",
    "inspection_date": "inspection_date",
    "result": "outcome",
}


def parse_fields(conformed: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Parse the date, result and counts, and add ``premise_id``.

    Invalid dates become null. ``lat`` and ``lon`` remain strings until ``parse_coordinates``,
    since most jobs need them from at most one row per premise.
    """
    with_dates = compute_once(
        conformed, inspection_date=to_instant("inspection_date", date_formats)
    )
    typed_columns = {
        "premise_id": premise_id("name", "address", "id"),
        "result": canonical_result("result"),
        "critical_cnt": to_count("critical_cnt"),
        "noncritical_cnt": to_count("noncritical_cnt"),
    }
    return (
        with_dates.withColumns(typed_columns)
        .withColumnRenamed("infraction_code", "code")
        .drop("id")
    )


def parse_coordinates(df: DataFrame) -> DataFrame:
    """Parse ``lat`` and ``lon`` as numbers. Both become null if either is missing or invalid."""
    lat, lon = F.col("lat"), F.col("lon")
    parsed = df.withColumns({"lat": to_number("lat"), "lon": to_number("lon")})
    is_complete = lat.isNotNull() & lon.isNotNull()
    return parsed.withColumns(
        {"lat": F.when(is_complete, lat), "lon": F.when(is_complete, lon)}
    )


def drop_undated(typed: DataFrame) -> DataFrame:
    """Drop rows with a missing or invalid date."""
    return typed.filter(F.col("inspection_date").isNotNull())


def clean_inspections(
    raw: DataFrame,
    field_map: Mapping[str, str] | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Clean a raw feed into ``INSPECTION_COLUMNS``, string coordinates and provenance columns."""
    return drop_undated(parse_fields(conform_feed(raw, field_map), date_formats))


def select_canonical_columns(
    inspections: DataFrame, *leading_columns: str
) -> DataFrame:
    """Select any ``leading_columns``, followed by the eleven published columns."""
    return inspections.select(*leading_columns, *INSPECTION_COLUMNS)


def in_window(years: Column | int, as_of: datetime) -> Column:
    """True if the inspection is at most ``years`` years before ``as_of``, with no upper bound.

    A null, zero or negative ``years`` disables the filter.
    """
    years = F.zeroifnull(F.lit(years))
    return F.when(
        years > 0, F.col("inspection_date") >= years_before(as_of, years)
    ).otherwise(True)


def trailing_years(
    inspections: DataFrame, years: Column | int, as_of: datetime
) -> DataFrame:
    """Filter to the last ``years`` calendar years. Premises with only older rows are dropped."""
    return inspections.filter(in_window(years, as_of))


def is_named(drop_empty: bool = False) -> Column:
    """True if neither name nor address is null and, with ``drop_empty``, neither is ``''``."""
    if drop_empty:
        return (null_to_empty("name") != "") & (null_to_empty("address") != "")
    return F.col("name").isNotNull() & F.col("address").isNotNull()


def drop_unnamed(df: DataFrame, drop_empty: bool = False) -> DataFrame:
    """Drop rows that fail ``is_named``. Whitespace-only values are kept."""
    if drop_empty:
        return df.filter((F.col("name") != "") & (F.col("address") != ""))
    return df.filter(is_named())


def select_unnamed_rows(df: DataFrame) -> DataFrame:
    """Return rows that cannot be published due to a null name or address, with a ``reason``."""
    reasons = [
        F.when(F.col(column).isNull(), f"null_{column}")
        for column in ("name", "address")
    ]
    return df.filter(~is_named()).withColumn("reason", F.concat_ws(",", *reasons))


def is_anonymous() -> Column:
    """True if the name or address is blank, in which case different businesses may share an id."""
    return is_blank("name") | is_blank("address")


def drop_anonymous(df: DataFrame) -> DataFrame:
    """Drop rows that cannot be attributed to a single business."""
    return df.filter(~is_anonymous())


def date_status_counts(years: int, as_of: datetime) -> list[Column]:
    """Return aggregate expressions counting total, invalid-date, too-old and retained rows."""
    has_date = F.col("inspection_date").isNotNull()
    is_in_window = in_window(years, as_of)
    return [
        F.count("*").alias("raw_rows"),
        F.count_if(~has_date).alias("bad_date_rows"),
        F.count_if(has_date & ~is_in_window).alias("too_old_rows"),
        F.count_if(has_date & is_in_window).alias("kept_rows"),
    ]


def ingest_counts(typed: DataFrame, years: int, as_of: datetime) -> DataFrame:
    """Return a one-row summary of feed row counts by date status and eligibility for each output."""
    return typed.agg(
        *date_status_counts(years, as_of),
        F.count_if(is_named()).alias("slim_rows"),
        F.count_if(is_named(drop_empty=True)).alias("page_rows"),
    )


def select_slim_columns(raw: DataFrame) -> DataFrame:
    """Select the four slim export columns as raw strings. Columns missing from the feed are null."""
    headers = {clean_header(header): header for header in reversed(raw.columns)}
    columns = [
        header_column(headers[normalized]) if normalized in headers else F.lit(None)
        for normalized in SLIM_HEADERS.values()
    ]
    return raw.select(*(column.cast("string") for column in columns)).toDF(
        *SLIM_HEADERS
    )


def slim_inspections(raw: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Return name, address, UTC date and raw outcome for named rows. Invalid dates become null."""
    utc_date = format_utc_date(to_instant("inspection_date", date_formats))
    return drop_unnamed(select_slim_columns(raw)).withColumn(
        "inspection_date", utc_date
    )
