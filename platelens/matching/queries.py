"""Named queries for business entity resolution."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from platelens.datasets import load_clean_feed, load_feed_page_rows, load_typed_feed
from platelens.matching import entities, identities, near_duplicates
from platelens.settings import REPORT_TIME


def identity_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the many-to-many mapping between premise ids (scoring) and place keys (lookup)."""
    return identities.identity_crosswalk(load_clean_feed(spark, data_dir))


def scored_places(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return each searchable place with the worst score and bucket among its premises."""
    return identities.scored_places(load_typed_feed(spark, data_dir), as_of)


def establishment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names and addresses each licence has traded under, with validity periods."""
    return identities.establishment_history(load_clean_feed(spark, data_dir))


def resolve_premises(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Resolve premise ids into businesses across spelling variants, renames and new licences."""
    return entities.resolve_premises(load_clean_feed(spark, data_dir), as_of)


def near_duplicate_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of places with near-duplicate names and addresses as merge candidates."""
    return near_duplicates.near_duplicate_places(load_feed_page_rows(spark, data_dir))
