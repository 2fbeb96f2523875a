"""Named queries over publisher feed files and the published files that back the lookup."""

from pyspark.sql import DataFrame, SparkSession

from platelens.datasets import load_parsed_feed_files
from platelens.operators.cleaning import drop_unnamed
from platelens.sources import published
from platelens.sources.tables import read_table


def scan_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and malformed records in each published file."""
    return published.scan_published(read_table(spark, data_dir, "published_files"))


def lookup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize published files of any layout to the lookup schema, dropping unnamed records."""
    records = published.published_records(
        read_table(spark, data_dir, "published_files")
    )
    return drop_unnamed(records, drop_empty=True).select(
        "src_seq.*", *published.PAGE_HEADERS
    )
