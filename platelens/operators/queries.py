"""Named queries on the main feed and the keyed table."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platelens.datasets import (
    load_clean_feed,
    load_publishable_feed,
    load_raw_feed,
    load_typed_feed,
)
from platelens.operators import cleaning, days, scoring, visits
from platelens.settings import REPORT_TIME, WINDOW_YEARS, BuildSettings
from platelens.sources.tables import read_table

log = logging.getLogger(__name__)


def clean_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed rows with premise ids and canonical results, and log the invalid-date count."""
    typed = load_typed_feed(spark, data_dir)
    counts = cleaning.ingest_counts(typed, 0, REPORT_TIME).select(
        "bad_date_rows", "raw_rows"
    )
    log.warning("dropped %d of %d feed rows for their date", *counts.first())
    return cleaning.select_canonical_columns(
        cleaning.drop_undated(typed), "src_seq", "delivered_at"
    )


def ingest_counts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    years: int = WINDOW_YEARS,
) -> DataFrame:
    """Count the feed rows read, dropped for an invalid date, older than the window and retained."""
    return cleaning.ingest_counts(load_typed_feed(spark, data_dir), years, as_of)


def venue_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME, years: int = 0
) -> DataFrame:
    """Return each premise's latest inspection, twelve-month counts, risk score and bucket."""
    return scoring.venue_scores(
        load_raw_feed(spark, data_dir), BuildSettings(as_of, years)
    )


def trailing_years(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    years: int = WINDOW_YEARS,
) -> DataFrame:
    """Return the clean inspections within a lookback window of ``years`` years."""
    recent = cleaning.trailing_years(load_clean_feed(spark, data_dir), years, as_of)
    return cleaning.select_canonical_columns(recent, "src_seq")


def latest_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest inspection row used to publish each venue, with its source position."""
    latest = scoring.latest_inspection(load_clean_feed(spark, data_dir))
    return cleaning.select_canonical_columns(latest, "src_seq")


def recent_counters(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return trailing twelve-month counts for each premise inspected in that period."""
    return scoring.recent_counters(load_clean_feed(spark, data_dir), as_of)


def attach_counters(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Join each stored premise to its recent feed counts; zeros indicate no recent activity."""
    stored = read_table(spark, data_dir, "stored_days")
    premises = stored.groupBy("premise_id").agg(
        F.max("inspection_date").alias("last_stored_day")
    )
    return scoring.attach_counters(premises, recent_counters(spark, data_dir, as_of))


def one_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full-reload batch for the keyed table, with one row per premise and day."""
    return days.one_per_day(load_publishable_feed(spark, data_dir))


def latest_by_premise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each premise's latest stored row, also registered as a temp view of the same name."""
    return days.latest_by_premise(read_table(spark, data_dir, "stored_days"))


def reconcile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a full reload, marking each key as new, changed, unchanged or missing from the feed."""
    stored = read_table(spark, data_dir, "stored_days")
    return days.reconcile_days(stored, one_per_day(spark, data_dir))


def inspection_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per premise and day, from the latest delivery that included it."""
    return visits.inspection_visits(load_clean_feed(spark, data_dir))
