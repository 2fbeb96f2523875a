"""Named queries that run a publishing job and return its output.

Each writes under ``out``, which defaults to a new folder in the shared checkpoint directory.
"""

from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platelens.datasets import load_clean_feed, load_publishable_feed, load_raw_feed
from platelens.jobs import daily, exports, merges, per_source, release
from platelens.operators import cleaning, days, scoring
from platelens.plans.staging import materialize
from platelens.session import new_work_folder
from platelens.settings import QUARANTINE, REPORT_TIME, WINDOW_YEARS, BuildSettings
from platelens.sinks import metadata
from platelens.sinks.csv_files import read_inspections
from platelens.sinks.geojson_files import read_features
from platelens.sinks.tables import KeyedTable
from platelens.sources.tables import read_table

SOURCE_NAME = "inspection_feed"
FIRST_RUN_DATE = date(2025, 8, 27)
LAST_RUN_DATE = REPORT_TIME.date()
PREVIOUS_REPORT_TIME = datetime(2025, 7, 29, 12, tzinfo=timezone.utc)


def publish_release(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Run the full build, quarantining unnamed rows, and return summary metrics for each output."""
    return release.publish_feed(
        load_raw_feed(spark, data_dir),
        SOURCE_NAME,
        out or new_work_folder(spark, "releases"),
        BuildSettings(as_of, mode=QUARANTINE),
        read_table(spark, data_dir, "stored_days"),
    ).summary()


def build_sources(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Process each publisher's landed files with its own settings, and return all venues."""
    return per_source.build_sources(
        read_table(spark, data_dir, "feed_sources"),
        read_table(spark, data_dir, "feed_files"),
        as_of,
        out or new_work_folder(spark, "sources"),
    ).venues()


def daily_rebuild(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    first: date = FIRST_RUN_DATE,
    last: date = LAST_RUN_DATE,
) -> DataFrame:
    """Publish the venues for each day in a range, and summarise each release by bucket."""
    out = out or new_work_folder(spark, "daily")
    daily.daily_rebuild(load_clean_feed(spark, data_dir), first, last, SOURCE_NAME, out)
    return daily.summarize_releases(spark, first, last, out)


def export_inspections(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the sorted inspection CSV, and read it back with row numbers in file order."""
    out = out or new_work_folder(spark, "inspections")
    path = exports.export_inspections(load_publishable_feed(spark, data_dir), out)
    return read_inspections(spark, path, row_number="row_no")


def export_venue_features(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Publish the scored venues as validated GeoJSON, and read the features back."""
    inspections = load_publishable_feed(spark, data_dir)
    venues = scoring.score_venues(inspections, as_of, scoring.FULL_DESCRIPTION_COLUMNS)
    return read_features(
        spark, exports.export_venues(venues, out or new_work_folder(spark, "venues"))
    )


def slim_export(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the four-column CSV and return its rows, keeping nulls that CSV cannot represent."""
    raw_df = load_raw_feed(spark, data_dir)
    exports.export_slim_csv(raw_df, out or new_work_folder(spark, "slim"))
    return cleaning.slim_inspections(raw_df)


def run_metadata(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    as_of: datetime = REPORT_TIME,
    years: int = WINDOW_YEARS,
) -> DataFrame:
    """Export metadata for a full-history run and a trailing-window run, and read both back."""
    out = out or new_work_folder(spark, "metadata")
    latest = F.max("inspection_date").alias("inspection_date")
    premises = materialize(
        load_publishable_feed(spark, data_dir).groupBy("premise_id").agg(latest)
    )

    def export_window_metadata(window_years: int) -> DataFrame:
        venues = cleaning.trailing_years(premises, window_years, as_of)
        metadata_df = metadata.run_metadata(venues, SOURCE_NAME, window_years, as_of)
        path = exports.export_metadata(metadata_df, f"{out}/years={window_years}")
        return metadata.read_metadata(spark, path).select(
            F.lit(window_years).alias("window_years"),
            "updated_at",
            "source_url",
            "total_venues",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
        )

    return reduce(DataFrame.unionByName, map(export_window_metadata, (0, years)))


def upsert_days(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert a full reload of the feed into the premise-day table, and return the merged table."""
    out = out or new_work_folder(spark, "days")
    table = KeyedTable(
        spark, f"{out}/days", days.DAY_KEY, period=days.quarter_partition()
    )
    if not table.exists():
        table.replace(read_table(spark, data_dir, "stored_days"))
    quarantine = KeyedTable(spark, f"{out}/quarantine", ["src_seq"])
    merges.merge_reload(load_clean_feed(spark, data_dir), table, quarantine)
    return table.read()


def day_versions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Store every version of each premise-day record with its delivery-based validity interval."""
    keys = [*days.DAY_KEY, "version_no"]
    table = KeyedTable(spark, out or new_work_folder(spark, "day-versions"), keys)
    table.replace(days.day_versions(load_publishable_feed(spark, data_dir)))
    return table.read()


def merge_venue_changes(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    as_of: datetime = REPORT_TIME,
    previous: datetime = PREVIOUS_REPORT_TIME,
    years: int = WINDOW_YEARS,
) -> DataFrame:
    """Update last month's venue table, and report each insert, update and delete."""
    inspections = load_clean_feed(spark, data_dir)
    table = KeyedTable(
        spark, out or new_work_folder(spark, "venue-table"), scoring.PREMISE_KEY
    )
    if not table.exists():
        table.replace(merges.venues_as_of(inspections, previous, years))
    current_venues = merges.venues_as_of(inspections, as_of, years)
    return merges.merge_venue_changes(table, current_venues)
