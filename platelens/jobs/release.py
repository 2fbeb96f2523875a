"""End-to-end build of a consistent release from a single feed.

A release is a folder containing::

    venues/        GeoJSON shards of the scored venues
    inspections/   the sorted CSV of cleaned rows
    days/          the previous release's premise-day table, with this feed upserted
    quarantine/    cleaned rows without a name or address, with the reason
    metadata.json  written last

The release is committed atomically after all outputs are written, so a run interrupted at any
point leaves the previous release intact.
"""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from platelens.errors import ValidationError
from platelens.functions.numbers import total
from platelens.operators import cleaning, days, scoring
from platelens.operators.fields import conform_feed
from platelens.plans.staging import cached, run_concurrently
from platelens.quality.venue_rules import validate_features
from platelens.settings import FAIL, BuildSettings
from platelens.sinks.csv_files import read_inspections, write_inspections
from platelens.sinks.geojson_files import read_features, write_features
from platelens.sinks.metadata import read_metadata, run_metadata, write_metadata
from platelens.sinks.versions import VersionedFolder
from platelens.sources.feed import CSV, read_feed
from platelens.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

_COUNTS_MESSAGE = "read %(raw_rows)s rows: %(bad_date_rows)s had a bad date and %(too_old_rows)s were too old"


@dataclass(frozen=True)
class Release:
    """Reader for a published release."""

    spark: SparkSession
    path: str

    @classmethod
    def current(cls, spark: SparkSession, out: str) -> "Release":
        """Return the current release in an output folder."""
        return cls(spark, VersionedFolder(spark, out).current_path())

    @property
    def inspections_path(self) -> str:
        """Path to the inspection CSV folder, which the lookup is served from."""
        return f"{self.path}/inspections"

    def venues(self) -> DataFrame:
        """Read the flattened venue features."""
        return read_features(self.spark, f"{self.path}/venues")

    def inspections(self) -> DataFrame:
        """Read the inspection CSV."""
        return read_inspections(self.spark, self.inspections_path)

    def days(self) -> DataFrame:
        """Read the premise-day table."""
        return self.spark.read.schema(SCHEMAS["stored_days"]).parquet(
            f"{self.path}/days"
        )

    def quarantine(self) -> DataFrame:
        """Read the quarantined rows."""
        return self.spark.read.parquet(f"{self.path}/quarantine")

    def metadata(self) -> DataFrame:
        """Read the run metadata."""
        return read_metadata(self.spark, self.path)

    def summary(self) -> DataFrame:
        """Count the rows, premises and critical infractions in each output for reconciliation."""
        outputs = {
            "inspections": self.inspections(),
            "venues": self.venues().withColumnRenamed("critical", "critical_cnt"),
            "days": self.days(),
            "quarantine": self.quarantine(),
        }
        output_metrics = [
            df.agg(
                F.lit(name).alias("output_name"),
                F.count("*").alias("row_count"),
                F.count_distinct("premise_id").alias("premises"),
                total("critical_cnt").alias("critical"),
            )
            for name, df in outputs.items()
        ]
        metadata_metrics = self.metadata().agg(
            F.lit("metadata"), F.count("*"), F.max("total_venues"), F.lit(0)
        )
        return reduce(DataFrame.union, [*output_metrics, metadata_metrics])


def publish(
    spark: SparkSession,
    source: str,
    out: str,
    settings: BuildSettings,
    feed_format: str = CSV,
    multi_line: bool = True,
) -> Release:
    """Build a release from the feed files at ``source``: a file, a folder or a glob pattern."""
    raw_df = read_feed(spark, source, feed_format, multi_line, settings.field_map)
    return publish_feed(raw_df, source, out, settings)


def publish_feed(
    raw_df: DataFrame,
    source: str,
    out: str,
    settings: BuildSettings,
    stored_days: DataFrame | None = None,
) -> Release:
    """Build a release from a raw feed and register the ``latest_by_premise`` view on it.

    Args:
        raw_df: The feed with its original column names, plus ``src_seq``.
        source: The feed name to record in the metadata.
        out: The output folder for releases.
        settings: The as-of time, window, field map and mode of the build.
        stored_days: The initial premise-day table, used if ``out`` has no release yet.

    Raises:
        FeedError: The feed has no name, address, date or result column.
        ValidationError: A venue is invalid or, in fail mode, a row lacks a name or address.
    """
    spark = raw_df.sparkSession
    releases = VersionedFolder(spark, out)
    if releases.version:
        stored_days = Release(spark, releases.current_path()).days()
    subfolder = releases.new_subfolder("release")
    path = releases.path(subfolder)

    counts = Observation()
    with cached(_clean(raw_df, settings, counts)) as clean_df:
        valid_df = cleaning.drop_unnamed(clean_df)
        unnamed_df = cleaning.select_unnamed_rows(clean_df)
        if settings.mode == FAIL:
            _require_no_unnamed_rows(unnamed_df)
        venues = scoring.score_venues(
            valid_df, settings.as_of, scoring.FULL_DESCRIPTION_COLUMNS
        )
        features = validate_features(scoring.to_geojson_features(venues))
        log.warning(_COUNTS_MESSAGE, counts.get)
        merged_days = days.upsert_days(stored_days, valid_df)
        run_concurrently(
            spark,
            lambda: write_features(features, f"{path}/venues"),
            lambda: write_inspections(valid_df, f"{path}/inspections"),
            lambda: merged_days.write.parquet(f"{path}/days"),
            lambda: unnamed_df.hint("rebalance").write.parquet(f"{path}/quarantine"),
        )
    write_metadata(run_metadata(features, source, settings.years, settings.as_of), path)
    releases.commit(current=subfolder)

    release = Release(spark, path)
    days.latest_by_premise(release.days())
    return release


def _clean(
    raw_df: DataFrame, settings: BuildSettings, counts: Observation
) -> DataFrame:
    """Return cleaned rows within the build window, recording dropped-row metrics in ``counts``."""
    parsed = cleaning.parse_fields(
        conform_feed(raw_df, settings.field_map), settings.date_formats
    )
    parsed = parsed.observe(
        counts, *cleaning.date_status_counts(settings.years, settings.as_of)
    )
    return cleaning.trailing_years(
        cleaning.drop_undated(parsed), settings.years, settings.as_of
    )


def _require_no_unnamed_rows(unnamed_df: DataFrame) -> None:
    stats = unnamed_df.agg(
        F.count("*").alias("rows"), F.min("src_seq").alias("first_seq")
    ).first()
    if stats.rows:
        raise ValidationError(
            f"{stats.rows} rows have no name or address, the first at position {stats.first_seq}"
        )
