"""Venue scoring: the latest inspection, 12-month counts, risk score and bucket per premise."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platelens.functions.dates import utc_day, years_before
from platelens.functions.geo import point_geometry
from platelens.functions.labels import CLOSED, CONDITIONAL
from platelens.functions.numbers import total
from platelens.functions.risk import risk_bucket, risk_score
from platelens.functions.text import null_to_empty
from platelens.operators.cleaning import (
    DETAIL_COLUMNS,
    clean_inspections,
    trailing_years,
    parse_coordinates,
)
from platelens.plans.ranking import first_per_key
from platelens.settings import BuildSettings

PREMISE_KEY = ("premise_id",)
PUBLISHED_COUNTS = ("closed", "conditional", "critical", "noncritical")
COUNTERS = (*PUBLISHED_COUNTS, "recent_rows")

# Columns taken from a venue's latest inspection, in addition to the date and result.
DESCRIPTION_COLUMNS = ("name", "address", "lat", "lon")
FULL_DESCRIPTION_COLUMNS = (*DESCRIPTION_COLUMNS, *DETAIL_COLUMNS)

VENUE_COLUMNS = (
    "premise_id",
    "name",
    "address",
    "latest_date",
    "latest_result",
    "lat",
    "lon",
    *PUBLISHED_COUNTS,
    "score",
    "bucket",
)


def recency(df: DataFrame, timestamp_col: str = "inspection_date") -> Column:
    """Return a sort key that is highest for the latest row. Ties go to the lowest ``src_seq``.

    ``src_seq`` is either a number or a struct of numbers, such as a file index and record index.
    """
    seq_type = df.schema["src_seq"].dataType
    seq_cols = ["src_seq"]
    if isinstance(seq_type, StructType):
        seq_cols = [f"src_seq.{name}" for name in seq_type.names]
    return F.struct(timestamp_col, *map(F.bitwise_not, seq_cols))


def is_recent(as_of: datetime) -> Column:
    """Match rows dated at most one calendar year before ``as_of``, including future dates."""
    return F.col("inspection_date") >= years_before(as_of, 1)


def counter_aggregates(condition: Column) -> list[Column]:
    """Return the ``COUNTERS`` aggregates over rows matching ``condition``, including duplicates."""
    result = F.col("result")
    return [
        F.count_if(condition & (result == CLOSED)).alias("closed"),
        F.count_if(condition & (result == CONDITIONAL)).alias("conditional"),
        total(F.when(condition, F.col("critical_cnt"))).alias("critical"),
        total(F.when(condition, F.col("noncritical_cnt"))).alias("noncritical"),
        F.count_if(condition).alias("recent_rows"),
    ]


def sum_counters() -> list[Column]:
    """Return aggregates that roll up partially aggregated ``COUNTERS``."""
    return [total(counter).alias(counter) for counter in COUNTERS]


def latest_row(describe: Sequence[str], sort_key: Column) -> Column:
    """Aggregate the latest row's date, result and ``describe`` columns into a ``latest`` struct."""
    row = F.struct(
        utc_day("inspection_date").alias("latest_date"),
        F.col("result").alias("latest_result"),
        *describe,
    )
    return F.max_by(row, sort_key).alias("latest")


def with_score(counters: DataFrame) -> DataFrame:
    """Add ``score`` and ``bucket``, computed from the counter columns."""
    closed = F.col("closed")
    conditional = F.col("conditional")
    score = risk_score(closed, conditional, F.col("critical"), F.col("recent_rows") > 0)
    scored = counters.withColumn("score", score)
    return scored.withColumn("bucket", risk_bucket(F.col("score"), closed, conditional))


def score_premises(inspections: DataFrame, as_of: datetime) -> DataFrame:
    """Compute only the counters, score and bucket per premise, using a hash aggregation."""
    return with_score(
        inspections.groupBy(*PREMISE_KEY).agg(*counter_aggregates(is_recent(as_of)))
    )


def score_venues(
    inspections: DataFrame,
    as_of: datetime,
    describe: Sequence[str] = DESCRIPTION_COLUMNS,
    keys: Sequence[str] = PREMISE_KEY,
) -> DataFrame:
    """Return one scored row per premise with its latest inspection details. Supports streaming.

    A single aggregation computes the latest row and the counters. Partial aggregation runs before
    the only shuffle, so a premise holding even a third of the feed does not cause skew.
    """
    latest = latest_row(describe, recency(inspections))
    totals = inspections.groupBy(*keys).agg(
        latest, *counter_aggregates(is_recent(as_of))
    )
    venues = with_score(totals.select(*keys, "latest.*", *COUNTERS)).drop("recent_rows")
    return parse_coordinates(venues) if "lat" in describe else venues


def venue_scores(raw_feed: DataFrame, settings: BuildSettings) -> DataFrame:
    """Clean and score a raw feed in one lazy plan, returning ``VENUE_COLUMNS``."""
    inspections = clean_inspections(raw_feed, settings.field_map, settings.date_formats)
    inspections = trailing_years(inspections, settings.years, settings.as_of)
    return score_venues(inspections, settings.as_of).select(*VENUE_COLUMNS)


def latest_inspection(inspections: DataFrame) -> DataFrame:
    """Return the full latest row for each premise. Ties go to the lowest ``src_seq``."""
    return first_per_key(
        inspections, PREMISE_KEY, [F.desc("inspection_date"), "src_seq"]
    )


def recent_counters(inspections: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the ``COUNTERS`` for each premise with at least one recent inspection."""
    return (
        inspections.filter(is_recent(as_of))
        .groupBy(*PREMISE_KEY)
        .agg(*counter_aggregates(F.lit(True)))
    )


def attach_counters(premises: DataFrame, counters: DataFrame) -> DataFrame:
    """Left join ``recent_counters`` to a premise-level table, filling missing counters with 0."""
    return premises.join(counters, list(PREMISE_KEY), "left").fillna(0, COUNTERS)


def to_geojson_features(
    venues: DataFrame, keep: Sequence[str] = (), extra: Sequence[str] = ()
) -> DataFrame:
    """Convert venues with ``FULL_DESCRIPTION_COLUMNS`` to a GeoJSON ``feature`` column.

    ``keep`` lists passthrough columns, and ``extra`` lists additional feature properties.
    """
    properties = F.struct(
        "premise_id",
        "name",
        "address",
        "latest_result",
        F.col("latest_date").cast("string").alias("latest_date"),
        F.col("score").cast("double").alias("score"),
        "bucket",
        F.struct(*PUBLISHED_COUNTS).alias("counts_12mo"),
        *(null_to_empty(column).alias(column) for column in DETAIL_COLUMNS),
        *extra,
    )
    feature = F.struct(
        F.lit("Feature").alias("type"),
        point_geometry(F.col("lon"), F.col("lat")).alias("geometry"),
        properties.alias("properties"),
    )
    return venues.select(*keep, feature.alias("feature"))
