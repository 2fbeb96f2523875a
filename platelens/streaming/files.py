"""Ingestion of publishers' files as they land."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from platelens.jobs.per_source import clean_records
from platelens.operators.cleaning import select_canonical_columns
from platelens.plans.staging import cached
from platelens.sinks.tables import AppendTable
from platelens.sources import landed
from platelens.streaming.increments import StreamOutput

INSPECTIONS = "inspections"
QUARANTINE = "quarantine"
FILE_LOG = "file_log"

_SCHEMAS = {
    INSPECTIONS: (
        "source_id bigint, file_id bigint, record_no bigint, premise_id string, name string, "
        "address string, inspection_date timestamp, result string, violation string, "
        "action string, severity string, code string, critical_cnt bigint, noncritical_cnt bigint"
    ),
    QUARANTINE: (
        "file_id bigint, source_id bigint, file_name string, status string, reason string, "
        "file_text string"
    ),
    FILE_LOG: (
        "file_id bigint, source_id bigint, status string, missing_fields string, records bigint"
    ),
}


def stream_feed_files(
    files: DataFrame,
    sources: DataFrame,
    output: StreamOutput,
    date_formats: Sequence[str] = (),
) -> StreamingQuery:
    """Append cleaned rows from valid files, quarantine rejected files in full, then log every file.

    Each table commits a micro-batch only once, so a failure between writes creates no duplicates.
    """
    for table_name, schema in _SCHEMAS.items():
        AppendTable(files.sparkSession, output.path(table_name)).create(
            StructType.fromDDL(schema)
        )

    def ingest_batch(batch_df: DataFrame, batch_key: str) -> None:
        def append(table_name: str, df: DataFrame) -> None:
            AppendTable(batch_df.sparkSession, output.path(table_name)).append(
                df, batch_key
            )

        validated = landed.judge_files(landed.parse_files(batch_df, sources))
        with cached(landed.without_accepted_text(validated)) as validated:
            provenance = ("source_id", "file_id", "record_no")
            append(
                INSPECTIONS,
                select_canonical_columns(
                    clean_records(validated, date_formats), *provenance
                ),
            )
            append(QUARANTINE, landed.rejected_files(validated))
            append(FILE_LOG, landed.file_report(validated))

    return output.start(files, ingest_batch)


def ingestion_summary(spark: SparkSession, output: StreamOutput) -> DataFrame:
    """Return each source's file, rejected file, row and premise counts, and latest inspection."""
    file_stats = (
        AppendTable(spark, output.path(FILE_LOG))
        .read()
        .groupBy("source_id")
        .agg(
            F.count("*").alias("files"),
            F.count_if(F.col("status") != landed.OK).alias("rejected_files"),
        )
    )
    row_stats = (
        AppendTable(spark, output.path(INSPECTIONS))
        .read()
        .groupBy("source_id")
        .agg(
            F.count("*").alias("clean_rows"),
            F.count_distinct("premise_id").alias("premises"),
            F.max("inspection_date").alias("newest"),
        )
    )
    return file_stats.join(row_stats, "source_id", "left").fillna(
        0, ["clean_rows", "premises"]
    )
