"""Build a release for multiple publishers, each with its own settings.

All sources run through one plan, keyed by source and premise, so work is distributed by row
rather than by source. The release contains::

    sources/source_id=<id>/output=venues|inspections|days|metadata/
    rejected_files/   files that could not be used, with the reason
    quarantine/       cleaned rows without a name or address, with the reason
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from platelens.operators import cleaning, days, scoring
from platelens.plans.staging import cached, run_concurrently
from platelens.quality.venue_rules import validate_features
from platelens.sinks.csv_files import write_inspections
from platelens.sinks.geojson_files import (
    COLLECTION_SCHEMA,
    flatten_features,
    write_features,
)
from platelens.sinks.metadata import METADATA_SCHEMA, metadata_columns
from platelens.sinks.versions import VersionedFolder
from platelens.sources import landed
from platelens.sources.tables import SCHEMAS

_SOURCE_KEY = ["source_id"]
_VENUE_KEY = ["source_id", "premise_id"]
_PARTITION_COLUMNS = ["source_id", "output"]


@dataclass(frozen=True)
class SourcesRelease:
    """Reader for a published multi-source release."""

    spark: SparkSession
    path: str

    def venues(self) -> DataFrame:
        """Read the venues for all sources, with ``source_id`` and ``VENUE_COLUMNS``."""
        features = flatten_features(
            self._read("venues", "json", COLLECTION_SCHEMA), _SOURCE_KEY
        )
        casts = {
            "latest_date": F.col("latest_date").cast("date"),
            "score": F.col("score").cast("long"),
        }
        return features.withColumns(casts).select(*_SOURCE_KEY, *scoring.VENUE_COLUMNS)

    def days(self) -> DataFrame:
        """Read the premise-day table for all sources."""
        return self._read("days", "parquet", SCHEMAS["stored_days"])

    def metadata(self) -> DataFrame:
        """Read the run metadata for all sources."""
        return self._read("metadata", "json", METADATA_SCHEMA)

    def rejected_files(self) -> DataFrame:
        """Read the list of rejected files."""
        return self.spark.read.parquet(f"{self.path}/rejected_files")

    def quarantine(self) -> DataFrame:
        """Read the quarantined rows."""
        return self.spark.read.parquet(f"{self.path}/quarantine")

    def _read(self, output: str, file_format: str, schema: str) -> DataFrame:
        schema = f"{schema}, source_id bigint, output string"
        all_outputs = self.spark.read.load(f"{self.path}/sources", file_format, schema)
        return all_outputs.filter(F.col("output") == output).drop("output")


def clean_records(
    validated_df: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Return cleaned inspections from accepted files, with their source, file and record number."""
    return cleaning.drop_undated(
        cleaning.parse_fields(landed.conform_records(validated_df), date_formats)
    )


def build_sources(
    sources: DataFrame,
    files: DataFrame,
    as_of: datetime,
    out: str,
    date_formats: Sequence[str] = (),
) -> SourcesRelease:
    """Build every source from its landed files and publish the results as one release."""
    spark = files.sparkSession
    releases = VersionedFolder(spark, out)
    stored_days = None
    if releases.version:
        stored_days = SourcesRelease(spark, releases.current_path()).days()
    subfolder = releases.new_subfolder("release")
    path = releases.path(subfolder)

    validated_df = landed.judge_files(landed.parse_files(files, sources))
    with (
        cached(landed.without_accepted_text(validated_df)) as validated_df,
        cached(
            _filter_to_source_window(clean_records(validated_df, date_formats), as_of)
        ) as clean_df,
    ):
        valid_df = cleaning.drop_unnamed(clean_df).withColumn(
            "src_seq", F.struct("file_id", "record_no")
        )
        venues = scoring.score_venues(
            valid_df, as_of, scoring.FULL_DESCRIPTION_COLUMNS, _VENUE_KEY
        )
        features = validate_features(
            scoring.to_geojson_features(venues, keep=_SOURCE_KEY)
        )
        merged_days = days.upsert_days(stored_days, valid_df, _SOURCE_KEY)
        metadata = _build_metadata(sources, features, as_of)
        rejected_df = landed.rejected_files(validated_df)
        unnamed_df = cleaning.select_unnamed_rows(clean_df)
        run_concurrently(
            spark,
            lambda: _write_sources(
                f"{path}/sources", features, valid_df, merged_days, metadata
            ),
            lambda: rejected_df.hint("rebalance").write.parquet(
                f"{path}/rejected_files"
            ),
            lambda: unnamed_df.hint("rebalance").write.parquet(f"{path}/quarantine"),
        )
    releases.commit(current=subfolder)
    return SourcesRelease(spark, path)


def _filter_to_source_window(records: DataFrame, as_of: datetime) -> DataFrame:
    return cleaning.trailing_years(records, F.col("window_years"), as_of).drop(
        "window_years"
    )


def _build_metadata(
    sources: DataFrame, features: DataFrame, as_of: datetime
) -> DataFrame:
    counts = sources.join(features.groupBy(*_SOURCE_KEY).count(), _SOURCE_KEY, "left")
    source = F.col("source_url")
    years = F.col("window_years")
    return counts.select(
        *_SOURCE_KEY, *metadata_columns(source, F.zeroifnull("count"), years, as_of)
    )


def _write_sources(
    path: str,
    features: DataFrame,
    inspections: DataFrame,
    merged_days: DataFrame,
    metadata: DataFrame,
) -> None:
    """Write the four partitioned outputs sequentially, as they share Spark's staging directory."""

    def tag_output(df: DataFrame, output: str) -> DataFrame:
        return df.withColumn("output", F.lit(output))

    def build_writer(df: DataFrame, output: str) -> DataFrameWriter:
        rebalanced_df = tag_output(df, output).hint("rebalance", *_SOURCE_KEY)
        return rebalanced_df.write.mode("append").partitionBy(*_PARTITION_COLUMNS)

    write_features(tag_output(features, "venues"), path, _PARTITION_COLUMNS)
    write_inspections(tag_output(inspections, "inspections"), path, _PARTITION_COLUMNS)
    build_writer(merged_days, "days").parquet(path)
    build_writer(metadata, "metadata").json(path, ignoreNullFields=False)
