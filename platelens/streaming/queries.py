"""Named queries that run a streaming job over the available data and return its output table.

Each query stores its tables and checkpoint under ``out``. Rerunning with the same ``out`` processes
only new files. If ``out`` is unset, the job starts from scratch in the shared checkpoint directory.
If ``every`` is set, for example to ``"10 minutes"``, it polls for new files until stopped.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from platelens.lookup.places import page_rows
from platelens.operators.cleaning import INSPECTION_COLUMNS, clean_inspections
from platelens.session import new_work_folder
from platelens.settings import REPORT_TIME
from platelens.sources.tables import FEED_TEXT_COLUMNS, read_table, stream_table
from platelens.streaming import clicks, days, feed, files, sessions
from platelens.streaming.increments import StreamOutput


def _output(spark: SparkSession, out: str | None, every: str | None) -> StreamOutput:
    return StreamOutput(out or new_work_folder(spark, "stream"), every)


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "inspection_feed")


def refresh_days(
    spark: SparkSession, data_dir: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Upsert all deliveries into the stored days and return each row with its delivery time."""
    output = _output(spark, out, every)
    stored_days = read_table(spark, data_dir, "stored_days")
    days.refresh_days(_feed(spark, data_dir), stored_days, output).awaitTermination()
    return (
        days.days_table(spark, output)
        .read()
        .select(*INSPECTION_COLUMNS, "delivered_at")
    )


def stream_feed_files(
    spark: SparkSession, data_dir: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Ingest landed files into one table of clean rows, and summarise it by source."""
    output = _output(spark, out, every)
    landed_files = stream_table(spark, data_dir, "feed_files")
    sources = read_table(spark, data_dir, "feed_sources")
    files.stream_feed_files(landed_files, sources, output).awaitTermination()
    return files.ingestion_summary(spark, output)


def stream_new_rows(
    spark: SparkSession, data_dir: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Deduplicate feed rows, regardless of how often or how late they are redelivered."""
    output = _output(spark, out, every)
    feed_rows = _feed(spark, data_dir).select(*FEED_TEXT_COLUMNS)
    feed.stream_new_rows(feed_rows, output).awaitTermination()
    return feed.read_current(spark, output, feed.NEW_ROWS)


def stream_latest_by_place(
    spark: SparkSession, data_dir: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Update the lookup's places table as feed rows arrive."""
    output = _output(spark, out, every)
    feed.stream_latest_by_place(
        page_rows(_feed(spark, data_dir)), output
    ).awaitTermination()
    return feed.read_current(spark, output, feed.PLACES)


def stream_venue_scores(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    every: str | None = None,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Update venue scores as feed rows arrive."""
    output = _output(spark, out, every)
    inspections = clean_inspections(_feed(spark, data_dir))
    feed.stream_venue_scores(inspections, as_of, output).awaitTermination()
    return feed.read_current(spark, output, feed.VENUES)


def stream_closure_alerts(
    spark: SparkSession, data_dir: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Return one alert per reported closure, marked withdrawn if a correction retracted it."""
    output = _output(spark, out, every)
    feed.stream_closure_alerts(
        clean_inspections(_feed(spark, data_dir)), output
    ).awaitTermination()
    return feed.read_current(spark, output, feed.ALERTS)


def stream_rolling_results(
    spark: SparkSession, data_dir: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Count results and critical infractions over sliding four-week windows of inspection time."""
    output = _output(spark, out, every)
    inspections = clean_inspections(_feed(spark, data_dir))
    feed.stream_rolling_results(inspections, output).awaitTermination()
    return feed.read_current(spark, output, feed.WINDOWS)


def stream_search_sessions(
    spark: SparkSession, data_dir: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Sessionize visitors' searches and return each session with its final query."""
    output = _output(spark, out, every)
    searches = stream_table(spark, data_dir, "search_requests")
    sessions.stream_search_sessions(searches, output).awaitTermination()
    return sessions.read_sessions(spark, output)


def stream_search_clicks(
    spark: SparkSession, data_dir: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Attribute each history click to the search that led to it."""
    output = _output(spark, out, every)
    searches = stream_table(spark, data_dir, "search_requests")
    history_clicks = stream_table(spark, data_dir, "history_requests")
    clicks.stream_search_clicks(searches, history_clicks, output).awaitTermination()
    return clicks.read_links(spark, output)
