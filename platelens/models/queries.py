"""Named queries that train a model and return its predictions."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from platelens.datasets import (
    load_clean_feed,
    load_feed_visits,
    load_parsed_feed_files,
    load_raw_feed,
)
from platelens.models import (
    failed_visits,
    field_maps,
    same_business,
    severity,
    topics,
    weekly_visits,
)
from platelens.operators.fields import conform_feed
from platelens.settings import REPORT_TIME

TRAIN_BEFORE = datetime(2025, 1, 1, tzinfo=timezone.utc)
HOLD_OUT_PREMISES_FROM = datetime(2024, 9, 1, tzinfo=timezone.utc)
FIRST_FORECAST_WEEK = date(2025, 5, 5)


def predict_failed_visits(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = TRAIN_BEFORE,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Return the failure probability and outcome of each premise's first post-training visit."""
    visits = load_feed_visits(spark, data_dir)
    return failed_visits.predict_failed_visits(
        visits, train_before.date(), as_of.date()
    )


def predict_severity(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict severity for infractions that are unlabelled or delivered after the training period."""
    return severity.predict_severity(
        conform_feed(load_raw_feed(spark, data_dir)), train_before
    )


def match_premises(
    spark: SparkSession, data_dir: str, hold_out_from: datetime = HOLD_OUT_PREMISES_FROM
) -> DataFrame:
    """Score whether two premises at one address are the same business, without licence features."""
    return same_business.match_premises(load_clean_feed(spark, data_dir), hold_out_from)


def forecast_weekly_visits(
    spark: SparkSession, data_dir: str, first_week: date = FIRST_FORECAST_WEEK
) -> DataFrame:
    """Return a twelve-week forecast of visits by result, with the actual counts."""
    visits = load_feed_visits(spark, data_dir)
    return weekly_visits.forecast_weekly_visits(visits, first_week)


def violation_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster infraction texts into topics and return each premise's share of findings per topic."""
    return topics.violation_topics(load_clean_feed(spark, data_dir))
