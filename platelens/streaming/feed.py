"""Streaming aggregation and digest-based deduplication jobs over the main feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platelens.functions.identity import content_digest
from platelens.functions.labels import CLOSED
from platelens.lookup import places
from platelens.operators import scoring
from platelens.operators.visits import select_visit_rows
from platelens.settings import as_utc
from platelens.sinks.tables import AppendTable, KeyedTable
from platelens.streaming.increments import StreamOutput, first_seen

NEW_ROWS = "new_rows"
PLACES = "places"
VENUES = "venues"
ALERTS = "alerts"
WINDOWS = "windows"

_TABLE_KEYS = {
    PLACES: ["place_key"],
    VENUES: ["premise_id"],
    ALERTS: ["premise_id", "closed_on"],
    WINDOWS: ["window_start"],
}


def read_current(
    spark: SparkSession, output: StreamOutput, table_name: str
) -> DataFrame:
    """Read the current contents of a table maintained by one of this module's jobs."""
    if table_name == NEW_ROWS:
        return AppendTable(spark, output.path(table_name)).read()
    return KeyedTable(spark, output.path(table_name), _TABLE_KEYS[table_name]).read()


def stream_new_rows(stream: DataFrame, output: StreamOutput) -> StreamingQuery:
    """Append each distinct row of string columns once. The state is a 32-byte digest per row."""
    AppendTable(stream.sparkSession, output.path(NEW_ROWS)).create(stream.schema)

    def append_batch(batch_df: DataFrame, batch_key: str) -> None:
        AppendTable(batch_df.sparkSession, output.path(NEW_ROWS)).append(
            batch_df, batch_key
        )

    hashed = stream.withColumn("_digest", content_digest(stream.columns))
    return output.start(first_seen(hashed, "_digest").drop("_digest"), append_batch)


def stream_latest_by_place(
    page_rows: DataFrame, output: StreamOutput
) -> StreamingQuery:
    """Maintain the latest row and the row count for each place."""
    keyed = places.with_place_key(places.with_inspected_at(page_rows)).withColumn(
        "row_count", F.lit(1)
    )
    latest = places.aggregate_latest_per_key(
        keyed, ["place_key"], ["name", "address", "result"]
    )
    return output.keep_current(latest, PLACES, _TABLE_KEYS[PLACES])


def stream_venue_scores(
    inspections: DataFrame, as_of: datetime, output: StreamOutput
) -> StreamingQuery:
    """Maintain venue scores for a fixed ``as_of``. Each ``as_of`` requires a separate output."""
    output.pin(inspections.sparkSession, as_of=as_utc(as_of).isoformat())
    venues = scoring.score_venues(inspections, as_of, describe=["name", "address"])
    venues = venues.select(
        *(name for name in scoring.VENUE_COLUMNS if name in venues.columns)
    )
    return output.keep_current(venues, VENUES, _TABLE_KEYS[VENUES])


def closure_alerts(inspections: DataFrame) -> DataFrame:
    """Return one alert per premise and day ever reported CLOSED, for batch or streaming input.

    An alert is marked withdrawn when a later delivery restates the day without a closure. Days
    without a closure are tracked too, since a correction may arrive before the closure it retracts.
    """
    is_closed = F.col("result") == CLOSED
    delivered = F.col("delivered_at")
    days = (
        select_visit_rows(inspections)
        .groupBy("premise_id", F.col("visit_date").alias("closed_on"))
        .agg(
            F.min(
                F.when(is_closed, F.struct(delivered, "src_seq", "name", "address"))
            ).alias("first"),
            (F.max(delivered) > F.max(F.when(is_closed, delivered))).alias("withdrawn"),
        )
    )
    return days.filter(F.col("first").isNotNull()).select(
        "premise_id",
        "closed_on",
        "first.name",
        "first.address",
        F.col("first.delivered_at").alias("alerted_at"),
        "withdrawn",
    )


def stream_closure_alerts(
    inspections: DataFrame, output: StreamOutput
) -> StreamingQuery:
    """Raise and withdraw ``closure_alerts`` as rows arrive."""
    return output.keep_current(closure_alerts(inspections), ALERTS, _TABLE_KEYS[ALERTS])


def rolling_results(inspections: DataFrame) -> DataFrame:
    """Count results and critical infractions over sliding four-week windows starting each Monday.

    Supports batch and streaming input.
    """
    # The Unix epoch was a Thursday, so a four-day offset aligns the windows to Monday.
    window = F.window("inspection_date", "28 days", "7 days", startTime="4 days")
    return (
        inspections.groupBy(window)
        .agg(*scoring.counter_aggregates(F.lit(True)))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("recent_rows").alias("row_count"),
            "closed",
            "conditional",
            "critical",
        )
    )


def stream_rolling_results(
    inspections: DataFrame, output: StreamOutput
) -> StreamingQuery:
    """Maintain ``rolling_results`` incrementally. The state is one row per week."""
    return output.keep_current(
        rolling_results(inspections), WINDOWS, _TABLE_KEYS[WINDOWS]
    )
