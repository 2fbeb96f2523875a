"""Run metadata, stored as a single JSON record."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platelens.filesystem import FileSystem
from platelens.functions.dates import format_utc_date, years_before
from platelens.settings import as_utc

_FILE_NAME = "metadata.json"

METADATA_SCHEMA = (
    "updated_at string, source_url string, total_venues bigint, "
    "window struct<start: string, end: string>"
)


def metadata_columns(
    source_url: Column, total_venues: Column, years: Column, as_of: datetime
) -> list[Column]:
    """Build the run metadata columns. The window start is null unless ``years`` is positive."""
    as_of = as_utc(as_of)
    start = F.when(years > 0, format_utc_date(years_before(as_of, years)))
    end = F.lit(as_of.date().isoformat())
    return [
        F.lit(as_of.isoformat()).alias("updated_at"),
        source_url.alias("source_url"),
        total_venues.alias("total_venues"),
        F.struct(start.alias("start"), end.alias("end")).alias("window"),
    ]


def run_metadata(
    venues: DataFrame, source_url: str, years: int, as_of: datetime
) -> DataFrame:
    """Return a single row with the run's timestamp, source URL, venue count and date window."""
    return venues.agg(
        *metadata_columns(F.lit(source_url), F.count("*"), F.lit(years), as_of)
    )


def write_metadata(metadata: DataFrame, folder: str) -> None:
    """Write the row of ``run_metadata`` to ``metadata.json``, with a null start spelled out."""
    metadata_json = metadata.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    ).first()[0]
    FileSystem(metadata.sparkSession, folder).create_text(
        f"{folder}/{_FILE_NAME}", metadata_json + "\n"
    )


def read_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``metadata.json`` of a folder back."""
    return spark.read.schema(METADATA_SCHEMA).json(
        f"{folder}/{_FILE_NAME}", mode="FAILFAST"
    )
