"""Build places: the latest row for each normalized name and address.

Functions in this package take *page rows*: the lookup's eight text fields, with a non-empty name
and address, plus ``src_seq``, the row's position in its source.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platelens.functions.dates import to_instant
from platelens.functions.display import (
    NO_NAME,
    NO_VALUE,
    detail_line,
    format_display_date,
)
from platelens.functions.identity import place_key
from platelens.functions.labels import status_class
from platelens.functions.text import fold_text, default_if_empty
from platelens.operators.cleaning import DETAIL_COLUMNS, drop_unnamed
from platelens.operators.fields import conform_feed
from platelens.operators.scoring import recency
from platelens.plans.joins import lookup_join
from platelens.plans.ranking import number_rows
from platelens.plans.staging import Measured, materialize_and_measure

CARD_FIELDS = ("inspection_date", "result", *DETAIL_COLUMNS)


def page_rows(
    raw_df: DataFrame,
    field_map: Mapping[str, str] | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Convert a raw feed to page rows, preserving the text and keeping rows with invalid dates."""
    conformed = conform_feed(raw_df, field_map).withColumnRenamed(
        "infraction_code", "code"
    )
    return with_inspected_at(drop_unnamed(conformed, drop_empty=True), date_formats)


def with_inspected_at(df: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Add the ``inspected_at`` timestamp column if it is missing. Invalid dates become null."""
    if "inspected_at" in df.columns:
        return df
    return df.withColumn("inspected_at", to_instant("inspection_date", date_formats))


def with_place_key(df: DataFrame) -> DataFrame:
    """Add ``place_key``, derived from the name and address."""
    return df.withColumn("place_key", place_key("name", "address"))


def count_place_variants(
    df: DataFrame, place_keys: DataFrame | None = None
) -> Measured:
    """Count rows per exact name and address, add ``place_key`` and filter to ``place_keys`` if set."""
    variants = with_place_key(df.groupBy("name", "address").count())
    return materialize_and_measure(
        variants
        if place_keys is None
        else variants.join(place_keys, "place_key", "left_semi")
    )


def filter_by_place_variants(df: DataFrame, variants: Measured) -> DataFrame:
    """Keep the rows matching ``variants`` and attach ``place_key`` without normalizing each row."""
    join_keys = ["name", "address"]
    counts = variants.table
    return lookup_join(
        df, variants, join_keys, spread_by="src_seq", counts=counts
    ).drop("count")


def newest_first() -> list[Column]:
    """Return the order of all user-facing lists: newest first, invalid dates last, then ``src_seq``."""
    return [F.desc_nulls_last("inspected_at"), F.asc("src_seq")]


def aggregate_latest_per_key(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return each key's latest ``fields``, by ``newest_first`` order, and its total ``row_count``."""
    latest = F.max_by(
        F.struct(*fields, "inspected_at", "src_seq"), recency(df, "inspected_at")
    )
    aggregated = df.groupBy(*keys).agg(
        latest.alias("latest"), F.sum("row_count").alias("row_count")
    )
    return aggregated.select(*keys, "latest.*", "row_count")


def latest_by_place(df: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Return the latest name, address, ``fields``, timestamp and source position per ``place_key``.

    Rows are pre-aggregated by exact name and address, so normalization runs once per variant
    rather than once per row.
    """
    counted = with_inspected_at(df).withColumn("row_count", F.lit(1))
    variants = with_place_key(
        aggregate_latest_per_key(counted, ["name", "address"], fields)
    )
    return aggregate_latest_per_key(
        variants, ["place_key"], ["name", "address", *fields]
    )


def with_normalized_text(places: DataFrame) -> DataFrame:
    """Add ``folded_name`` and ``folded_address``.

    They can't be recovered by splitting the key, because either may contain the ``|`` delimiter.
    """
    normalized_columns = {
        "folded_name": fold_text("name"),
        "folded_address": fold_text("address"),
    }
    return places.withColumns(normalized_columns)


def rank_places_by_recency(places: DataFrame) -> DataFrame:
    """Add ``recency_no``, a 1-based row number over all places, newest first."""
    return number_rows(places, newest_first(), "recency_no")


def result_cards(places: DataFrame, *leading_columns: str) -> DataFrame:
    """Select ``leading_columns`` followed by each place's display card. Requires ``CARD_FIELDS``."""
    return places.select(
        *leading_columns,
        "place_key",
        default_if_empty("name", NO_NAME).alias("name"),
        "address",
        default_if_empty("result", NO_VALUE).alias("shown_result"),
        status_class("result").alias("status"),
        default_if_empty(format_display_date("inspection_date"), NO_VALUE).alias(
            "last_day"
        ),
        detail_line("code", "violation", "action", "severity").alias("detail"),
    )
