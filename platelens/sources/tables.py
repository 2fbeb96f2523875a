"""Warehouse tables, each stored as a ``<name>.parquet`` file or directory under ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from platelens.operators.fields import FIELDS

FEED_TEXT_COLUMNS = (
    "establishment_id",
    "establishment_name",
    "establishment_address",
    "inspection_date",
    "outcome",
    "infraction_details",
    "action",
    "severity",
    "infraction_code",
    "critical_infractions",
    "noncritical_infractions",
    "latitude",
    "longitude",
)

SCHEMAS = {
    "inspection_feed": "src_seq bigint, delivered_at timestamp, "
    + ", ".join(f"{column} string" for column in FEED_TEXT_COLUMNS),
    "stored_days": (
        "premise_id string, name string, address string, inspection_date date, result string, "
        "violation string, action string, severity string, code string, "
        "critical_cnt bigint, noncritical_cnt bigint"
    ),
    "feed_sources": (
        "source_id bigint, source_url string, feed_format string, window_years int, "
        f"field_map struct<{', '.join(f'{field}: string' for field in FIELDS)}>"
    ),
    "feed_files": (
        "file_id bigint, source_id bigint, file_name string, landed_at timestamp, file_text string"
    ),
    "published_files": "file_id bigint, file_text string",
    "venue_documents": "document_id bigint, document_text string",
    "search_requests": "request_id bigint, visitor_id bigint, typed_at timestamp, q string",
    "history_requests": (
        "request_id bigint, visitor_id bigint, clicked_at timestamp, "
        "place_name string, place_address string"
    ),
}

INCREMENT_BYTES = 64 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    increment_bytes: int = INCREMENT_BYTES,
) -> DataFrame:
    """Stream a table's files as they arrive, reading about ``increment_bytes`` per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxBytesPerTrigger=increment_bytes,
        # By default, Spark ignores files more than a week older than the latest one it has seen.
        maxFileAge="36500d",
    )
    # File streams require a directory or glob; the braces turn a single file path into a glob.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
