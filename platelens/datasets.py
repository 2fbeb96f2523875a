"""Shared input datasets for the named queries, as lazy plans over the warehouse tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from platelens.lookup import places
from platelens.operators import cleaning, scoring, visits
from platelens.operators.fields import conform_feed
from platelens.sources import landed
from platelens.sources.tables import read_table


def load_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the main feed as it was delivered."""
    return read_table(spark, data_dir, "inspection_feed")


def load_typed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and parse the main feed, keeping rows with invalid dates."""
    return cleaning.parse_fields(conform_feed(load_raw_feed(spark, data_dir)))


def load_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned inspections from the main feed."""
    return cleaning.clean_inspections(load_raw_feed(spark, data_dir))


def load_publishable_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned inspections that have the name and address required for publishing."""
    return cleaning.drop_unnamed(load_clean_feed(spark, data_dir))


def load_feed_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the visits in the main feed."""
    return visits.inspection_visits(load_clean_feed(spark, data_dir))


def load_premise_scores(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    """Return the counters, score and bucket of each premise in the main feed."""
    return scoring.score_premises(load_clean_feed(spark, data_dir), as_of)


def load_feed_page_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rows of the main feed that the lookup can display."""
    return places.page_rows(load_raw_feed(spark, data_dir))


def load_feed_places(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Load each place in the main feed, with the given fields from its latest row."""
    return places.latest_by_place(load_feed_page_rows(spark, data_dir), fields)


def load_parsed_feed_files(
    spark: SparkSession, data_dir: str, feed_format: str | None = None
) -> DataFrame:
    """Parse the landed files using each source's settings, optionally filtered to one format."""
    sources = read_table(spark, data_dir, "feed_sources")
    if feed_format:
        sources = landed.sources_in_format(sources, feed_format)
    return landed.parse_files(read_table(spark, data_dir, "feed_files"), sources)
