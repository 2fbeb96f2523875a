"""Standalone exports. Each atomically replaces its folder's previous export and returns its path.

Use ``VersionedFolder(spark, out).current_path()`` to locate the current export.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from platelens.operators.cleaning import select_canonical_columns, slim_inspections
from platelens.operators.scoring import to_geojson_features
from platelens.plans.staging import cached
from platelens.quality.venue_rules import validate_features
from platelens.sinks.csv_files import write_inspections, write_slim
from platelens.sinks.geojson_files import write_features
from platelens.sinks.metadata import write_metadata
from platelens.sinks.versions import VersionedFolder


def export_inspections(inspections: DataFrame, out: str) -> str:
    """Publish cleaned, named inspections as the sorted eleven-column CSV."""
    # Cache the input, or the sort's sampling pass would cause the feed to be cleaned twice.
    with cached(select_canonical_columns(inspections, "src_seq")) as cached_df:
        return _replace(out, "inspections", cached_df, write_inspections)


def export_venues(venues: DataFrame, out: str) -> str:
    """Publish venues with all description columns as GeoJSON. Write nothing if any is invalid."""
    return _replace(
        out, "venues", validate_features(to_geojson_features(venues)), write_features
    )


def export_metadata(metadata: DataFrame, out: str) -> str:
    """Publish the row of ``run_metadata`` as ``metadata.json``."""
    return _replace(out, "metadata", metadata, write_metadata)


def export_slim_csv(
    raw_df: DataFrame, out: str, date_formats: Sequence[str] = ()
) -> str:
    """Publish the four-column CSV directly from a raw feed."""
    return _replace(out, "slim", slim_inspections(raw_df, date_formats), write_slim)


def _replace(
    out: str, label: str, df: DataFrame, write: Callable[[DataFrame, str], None]
) -> str:
    folder = VersionedFolder(df.sparkSession, out)
    subfolder = folder.new_subfolder(label)
    write(df, folder.path(subfolder))
    folder.commit(current=subfolder)
    return folder.current_path()
