"""Named data quality queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platelens.datasets import (
    load_clean_feed,
    load_publishable_feed,
    load_parsed_feed_files,
    load_raw_feed,
    load_typed_feed,
)
from platelens.operators.fields import conform_feed
from platelens.quality import premises, rows, venue_rules
from platelens.session import new_work_folder
from platelens.settings import REPORT_TIME
from platelens.sinks.tables import KeyedTable
from platelens.sources.tables import FEED_TEXT_COLUMNS, read_table


def venue_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each GeoJSON rule violation in the pending venue documents, with its JSON path."""
    return venue_rules.find_document_violations(
        read_table(spark, data_dir, "venue_documents")
    )


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's text columns: null, blank and distinct counts, and most frequent value."""
    return rows.profile_columns(load_raw_feed(spark, data_dir), FEED_TEXT_COLUMNS)


def feed_row_faults(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Write invalid feed rows to a review table and return one row per failed check."""
    review_table = KeyedTable(
        spark, out or new_work_folder(spark, "faulty-rows"), ["src_seq"]
    )
    review_table.replace(rows.faulty_rows(load_raw_feed(spark, data_dir), as_of))
    return review_table.read().select("src_seq", F.explode("faults").alias("fault"))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate feed rows. Scoring does not deduplicate, so every copy is counted."""
    return rows.duplicate_rows(load_raw_feed(spark, data_dir), FEED_TEXT_COLUMNS)


def result_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how scoring and the lookup badge classify each outcome label, and flag mismatches."""
    return rows.result_label_audit(conform_feed(load_raw_feed(spark, data_dir)))


def latest_tie_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find premises where the venue and the keyed table report different latest results."""
    return premises.latest_tie_conflicts(load_publishable_feed(spark, data_dir))


def coordinate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find venues whose published point is missing, out of range or far from their usual one."""
    return premises.coordinate_audit(load_clean_feed(spark, data_dir))
